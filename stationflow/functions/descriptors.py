"""Parsing of the descriptors that the export service uses to identify what a series measures."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

# <aggregation code>,0,<period in seconds>/<four level fields>/<variable>. The pattern is not anchored and
# the code is one digit, so 254,0,0/... has code 4. (?d) makes LF the only line terminator that ends the variable.
DESCRIPTOR_PATTERN = r"(?d)([0-9]),0,([0-9]+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)"
DESCRIPTOR_FIELDS = ("agg_code", "agg_period", "l1", "l2", "l3", "l4", "variable")
NUMERIC_DESCRIPTOR_FIELDS = ("agg_code", "agg_period")

# Variable codes.
TEMPERATURE = "B12101"
PRECIPITATION = "B13011"

# Aggregation codes.
ACCUMULATION = 1
MAXIMUM = 2
MINIMUM = 3

# Aggregation periods, in seconds.
DAILY = 86400
HOURLY = 3600
QUARTER_HOURLY = 900

# Variable names used in the observation store.
T_MIN = "T_MIN"
T_MAX = "T_MAX"
RAIN = "RAIN"


def parse_descriptor(descriptor: Column) -> dict[str, Column]:
    """Parse a descriptor into its seven named fields; all are null if it does not match the pattern."""
    is_match = descriptor.rlike(DESCRIPTOR_PATTERN)

    def extract_field(group: int, name: str) -> Column:
        text = regexp_extract(descriptor, DESCRIPTOR_PATTERN, group)
        return (
            text.try_cast("int")
            if name in NUMERIC_DESCRIPTOR_FIELDS
            else when(is_match, text)
        )

    return {
        name: extract_field(group, name)
        for group, name in enumerate(DESCRIPTOR_FIELDS, start=1)
    }


def stored_variable(descriptor: Column) -> Column:
    """Map a maximum or minimum temperature descriptor to T_MAX or T_MIN, and any other descriptor to null."""
    variable = when(descriptor.startswith(f"{MAXIMUM},"), T_MAX).when(
        descriptor.startswith(f"{MINIMUM},"), T_MIN
    )
    return when(descriptor.endswith(f"/{TEMPERATURE}"), variable)

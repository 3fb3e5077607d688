"""String helpers for station names, delivery file names and JSON."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring,
    when,
)

# Delivered files are named <prefix><task><extension>. Parsing relies only on the prefix's length, not its content.
DELIVERY_PREFIX = "export-"
REPORT_ENDING = ".csv"
ARCHIVE_ENDING = ".zip"

# Random sentinel key that will not collide with any key in the input JSON.
_END_SENTINEL = uuid.uuid4().hex


def normalize_station_name(name: Column | str) -> Column:
    """Lowercase a station name and trim Unicode whitespace. Names with the same result cannot share a request."""
    return regexp_replace(lower(name), r"(?U)\A\s+|(?<!\s)\s+\z", "")


def parse_delivery_task(file_name: Column | str, extension: str) -> Column:
    """Extract the task from the name of a delivered file with the given extension."""
    task_length = length(file_name) - (len(DELIVERY_PREFIX) + len(extension))
    return substring(file_name, len(DELIVERY_PREFIX) + 1, task_length)


def build_delivery_name(task: Column | str, extension: str) -> Column:
    """Build the file name under which the service delivers a task."""
    return concat(lit(DELIVERY_PREFIX), task, lit(extension))


def parse_json_object(text: Column | str, *field_names: str) -> Column:
    """Parse the given fields of a JSON object into a struct of variants; null if the text is not a JSON object."""
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content after the object.
    wrapped = concat(lit("["), text, lit(f', {{"{_END_SENTINEL}": true}}]'))
    fields_ddl = ", ".join(
        f"`{name}`: variant" for name in (*field_names, _END_SENTINEL)
    )
    objects = from_json(
        wrapped, f"array<struct<{fields_ddl}>>", {"allowSingleQuotes": "false"}
    )
    return when(isnotnull(get(objects, 1)[_END_SENTINEL]), get(objects, 0))


def extract_json_string(variant: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))

"""Conversion of named conditions to labels."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of all conditions that are true."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )

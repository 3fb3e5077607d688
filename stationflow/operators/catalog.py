"""Decode, join, compare and validate the station and series catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from stationflow.functions.descriptors import (
    DESCRIPTOR_PATTERN,
    MAXIMUM,
    MINIMUM,
    TEMPERATURE,
    parse_descriptor,
)
from stationflow.functions.geo import has_position
from stationflow.functions.labels import matching_labels
from stationflow.functions.numbers import truncate_to_whole
from stationflow.functions.text import normalize_station_name
from stationflow.functions.times import parse_catalog_date
from stationflow.operators.joins import skew_join
from stationflow.schemas import SERIES, STATIONS, column_types


def decode_series(series: DataFrame) -> DataFrame:
    """Parse the series list into `id`, the descriptor `v`, its seven fields, `begin_date` and `end_date`.

    Malformed descriptors and timestamps parse to null; no rows are dropped. Extra columns pass through.
    """
    fields = parse_descriptor(col("variable"))
    return series.select(
        col("station").alias("id"),
        col("variable").alias("v"),
        *[field.alias(name) for name, field in fields.items()],
        parse_catalog_date(col("begin_time")).alias("begin_date"),
        parse_catalog_date(col("end_time")).alias("end_date"),
        *_extra_columns(series, SERIES),
    )


def join_station_series(stations: DataFrame, series: DataFrame) -> DataFrame:
    """Build the catalog by inner-joining the stations with the decoded series list."""
    extra_columns = _extra_columns(stations, STATIONS) + _extra_columns(series, SERIES)
    joined = skew_join(stations, decode_series(series), "id")
    return joined.select(*joined.drop(*extra_columns).columns, *extra_columns)


def _extra_columns(df: DataFrame, schema: str) -> list[str]:
    return [name for name in df.columns if name not in column_types(schema)]


def select_coarsest_extreme_series(
    stations: DataFrame, series: DataFrame, variable: str = TEMPERATURE
) -> DataFrame:
    """Select each station's maximum and minimum series with the longest period, which are cheapest to download.

    Ties are broken by the greatest descriptor, then by the latest dates.
    """
    coarsest = (
        decode_series(series)
        .filter((col("variable") == variable) & col("agg_code").isin(MAXIMUM, MINIMUM))
        .groupBy("id", "agg_code")
        .agg(F.max(struct("agg_period", "v", "begin_date", "end_date")).alias("chosen"))
    )
    return coarsest.join(stations, "id").select(
        "id", "agg_code", "name", "network", "lon", "lat", "height", "chosen.*"
    )


def diff_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the series that were added, removed or changed dates between two snapshots of the series list.

    A series with multiple rows spans from its earliest valid begin date to its latest valid end date.
    """
    combined = (
        decode_series(old)
        .withColumn("is_new", lit(False))
        .unionByName(decode_series(new).withColumn("is_new", lit(True)))
        .filter("v IS NOT NULL")
    )
    date_ranges = combined.groupBy(col("id").alias("station"), "v").agg(
        expr("bool_or(NOT is_new) AS in_old"),
        expr("bool_or(is_new) AS in_new"),
        expr("min(begin_date) FILTER (WHERE NOT is_new) AS old_begin"),
        expr("max(end_date) FILTER (WHERE NOT is_new) AS old_end"),
        expr("min(begin_date) FILTER (WHERE is_new) AS new_begin"),
        expr("max(end_date) FILTER (WHERE is_new) AS new_end"),
    )
    change = expr(
        """CASE WHEN NOT in_old THEN 'added'
                WHEN NOT in_new THEN 'removed'
                WHEN NOT (old_begin <=> new_begin AND old_end <=> new_end) THEN 'changed' END"""
    )
    return date_ranges.select(
        "station",
        "v",
        change.alias("change"),
        "old_begin",
        "old_end",
        "new_begin",
        "new_end",
    ).filter("change IS NOT NULL")


def count_catalog_errors(stations: DataFrame, series: DataFrame) -> DataFrame:
    """Count the catalog rows that cannot be planned or resolved, by station id and error type."""
    series_errors = _count_series_errors(series)
    station_errors = stations.select(
        "id",
        matching_labels(
            no_name=expr("coalesce(name, '') = ''"),
            no_network=expr("coalesce(network, '') = ''"),
            no_height=truncate_to_whole(col("height")).isNull(),
            bad_position=~has_position(),
        ).alias("station_faults"),
    )

    def build_error(label: Column, n_rows: Column) -> Column:
        return struct(label.alias("fault"), n_rows.cast("bigint").alias("n_rows"))

    counts = {
        "no_series": expr("if(n_series IS NULL, 1, 0)"),
        "unknown_station": expr("if(station_faults IS NULL, n_series, 0)"),
        **{
            label: col(label)
            for label in ("bad_descriptor", "bad_time", "reversed", "repeated_series")
        },
    }
    errors = concat(
        transform(
            coalesce("station_faults", array()),
            lambda label: build_error(label, lit(1)),
        ),
        array(*[build_error(lit(label), n_rows) for label, n_rows in counts.items()]),
    )
    return (
        station_errors.join(series_errors, "id", "full")
        .select("id", inline(errors))
        .filter("n_rows > 0")
    )


def _count_series_errors(series: DataFrame) -> DataFrame:
    per_series = (
        decode_series(series)
        .groupBy("id", "v")
        .agg(
            count("*").alias("n"),
            expr("count_if(begin_date IS NULL OR end_date IS NULL) AS bad_time"),
            expr("count_if(end_date < begin_date) AS reversed"),
        )
    )
    return per_series.groupBy("id").agg(
        F.sum("n").alias("n_series"),
        F.sum(when(col("v").rlike(DESCRIPTOR_PATTERN), 0).otherwise(col("n"))).alias(
            "bad_descriptor"
        ),
        F.sum("bad_time").alias("bad_time"),
        F.sum("reversed").alias("reversed"),
        expr("sum(n) FILTER (WHERE v IS NOT NULL AND n > 1) AS repeated_series"),
    )


def find_duplicate_station_names(stations: DataFrame) -> DataFrame:
    """Find names shared by multiple stations, ignoring case and surrounding whitespace.

    Such stations cannot share a request. `n_ambiguous` counts those not uniquely identified by a report's name
    and network, and `n_inseparable` counts those that also share the same position and height.
    """
    location_counts = (
        stations.filter("name IS NOT NULL")
        .groupBy(
            "name",
            "network",
            "lon",
            "lat",
            truncate_to_whole(col("height")).alias("level"),
        )
        .count()
    )
    name_network_counts = location_counts.groupBy("name", "network").agg(
        F.sum("count").alias("n"),
        expr(
            "sum(if(count > 1 AND lon IS NOT NULL AND lat IS NOT NULL AND level IS NOT NULL, count, 0))"
        ).alias("n_together"),
    )
    name_counts = name_network_counts.groupBy(
        normalize_station_name("name").alias("name_key")
    ).agg(
        F.sum("n").alias("n_stations"),
        count_distinct("name").alias("n_spellings"),
        count_distinct("network").alias("n_networks"),
        expr("sum(if(network IS NOT NULL AND n > 1, n, 0)) AS n_ambiguous"),
        expr("sum(if(network IS NOT NULL, n_together, 0)) AS n_inseparable"),
    )
    return name_counts.filter("n_stations > 1")


def get_task_series(resolved: DataFrame, series: DataFrame) -> DataFrame:
    """Return all catalog series for each task's resolved stations, to show what else it could have included."""
    task_stations = resolved.select(
        "task", "id", "name", "network", "lon", "lat"
    ).distinct()
    return skew_join(task_stations, decode_series(series), "id").select(
        "task",
        "id",
        "name",
        "network",
        "begin_date",
        "end_date",
        "agg_period",
        "agg_code",
        "lon",
        "lat",
    )

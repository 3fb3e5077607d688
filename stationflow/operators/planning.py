"""Plan a backfill: build work items, find the pending ones and order the request queue."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    when,
)

from stationflow.functions.descriptors import parse_descriptor
from stationflow.functions.requests import MAX_BATCH_ROWS, estimate_row_count
from stationflow.functions.times import DAY_SECONDS
from stationflow.operators.joins import skew_join
from stationflow.operators.numbering import with_row_numbers
from stationflow.schemas import WORK_ITEM_COLUMNS

DEFAULT_SECTION_DAYS = 15 * 365

# Join key for checking whether the ledger covers a work item. It does not include dates.
ITEM_KEY = ["id", "v", "timeline_section"]

# Queue sort order as (column, direction) pairs: the largest and most recent items come first.
QUEUE_ORDER = (
    ("row_count", "descending"),
    ("timeline_section", "descending"),
    ("id", "ascending"),
    ("v", "ascending"),
    ("from_date", "ascending"),
    ("to_date", "ascending"),
)


@dataclass(frozen=True)
class Backfill:
    """Backfill configuration: the series and date range to download.

    `variables`, `codes` and `periods` (seconds) each accept a single value or a sequence. The timeline is split
    every `section_days` days; section bounds are inclusive, so adjacent sections overlap by one day. The ledger
    refers to sections by number, so keep `first_date` and `section_days` fixed for the lifetime of a ledger.
    """

    variables: str | Sequence[str]
    codes: int | Sequence[int]
    periods: int | Sequence[int]
    first_date: date
    last_date: date
    section_days: int = DEFAULT_SECTION_DAYS

    def __post_init__(self) -> None:
        if self.last_date < self.first_date:
            raise ValueError(
                f"last_date {self.last_date} is before first_date {self.first_date}"
            )
        if self.section_days <= 0:
            raise ValueError(f"section_days must be positive, not {self.section_days}")
        if any(period <= 0 for period in _as_list(self.periods)):
            raise ValueError(f"periods must be positive, not {self.periods}")

    @property
    def n_sections(self) -> int:
        """The number of sections, which is zero if `first_date` equals `last_date`."""
        return -((self.first_date - self.last_date).days // self.section_days)

    def selects(self) -> Column:
        """Return a predicate that matches parsed descriptors against the configured periods, codes and variables."""
        return (
            col("agg_period").isin(_as_list(self.periods))
            & col("agg_code").isin(_as_list(self.codes))
            & col("variable").isin(_as_list(self.variables))
        )


def _as_list[T](values: T | Sequence[T]) -> list[T]:
    return [values] if isinstance(values, str | int) else list(values)


def build_work_items(
    catalog: DataFrame, backfill: Backfill, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one work item per selected catalog row and overlapping section, with an estimated row count.

    `keep` lists additional catalog columns to include in the output.
    """
    return split_into_sections(catalog.filter(backfill.selects()), backfill).select(
        *WORK_ITEM_COLUMNS, *keep
    )


def split_into_sections(ranges: DataFrame, backfill: Backfill) -> DataFrame:
    """Split each `begin_date` to `end_date` range at section boundaries, clipping it to the backfill timeline.

    Null and reversed ranges produce no rows. Sections are evenly spaced, so the overlapping sections are
    computed per row without a join.
    """
    step = backfill.section_days
    first_date = lit(backfill.first_date)
    last_date = lit(backfill.last_date)
    begin = col("begin_date")
    end = col("end_date")
    section = col("timeline_section")
    # A range that begins on a boundary also overlaps the section that ends there.
    first_idx = greatest(floor((datediff(begin, first_date) - 1) / step), lit(0)).cast(
        "int"
    )
    last_idx = least(
        floor(datediff(end, first_date) / step), lit(backfill.n_sections - 1)
    ).cast("int")
    sections = when(
        (first_idx <= last_idx) & (begin <= end) & (begin <= last_date),
        sequence(first_idx, last_idx),
    )
    section_start = date_add(first_date, section * step)
    return (
        ranges.withColumn("timeline_section", explode(sections))
        .withColumns(
            {
                "from_date": greatest(begin, section_start),
                "to_date": least(end, date_add(section_start, step), last_date),
            }
        )
        .withColumn(
            "row_count", estimate_row_count("from_date", "to_date", "agg_period")
        )
    )


def build_range_items(
    ranges: DataFrame, stations: DataFrame, backfill: Backfill
) -> DataFrame:
    """Build work items for the `ranges` (id, v, from_date, to_date) that the backfill selects.

    Stations missing from the catalog are dropped because their reports could not be resolved. A boundary day
    shared by two sections is assigned only to the later one.
    """
    selected_ranges = ranges.withColumns(parse_descriptor(col("v"))).filter(
        backfill.selects()
    )
    station_ranges = skew_join(selected_ranges, stations.select("id", "name"), "id")
    date_ranges = station_ranges.withColumnsRenamed(
        {"from_date": "begin_date", "to_date": "end_date"}
    )
    next_section = col("timeline_section") + 1
    section_end = date_add(
        lit(backfill.first_date), next_section * backfill.section_days - 1
    )
    return (
        split_into_sections(date_ranges, backfill)
        .withColumn(
            "to_date",
            least("to_date", when(next_section < backfill.n_sections, section_end)),
        )
        .filter("from_date <= to_date")
        .withColumn(
            "row_count", estimate_row_count("from_date", "to_date", "agg_period")
        )
        .select(*WORK_ITEM_COLUMNS)
    )


def filter_pending_items(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the items whose series and section have no match in the `requests` ledger."""
    covered_keys = requests.select(*ITEM_KEY).distinct()
    return skew_join(items, covered_keys, ITEM_KEY, "left_anti").select(*items.columns)


def queue_order(prefix: str = "") -> list[Column]:
    """Return the queue order as sort expressions. Use `prefix` to sort by the fields of a struct column."""
    sort_funcs = {"ascending": asc, "descending": desc}
    return [sort_funcs[direction](prefix + name) for name, direction in QUEUE_ORDER]


def build_request_queue(items: DataFrame) -> DataFrame:
    """Add a one-based `queue_pos` to the items, largest row count first."""
    return with_row_numbers(items, queue_order(), "queue_pos")


def split_items(items: DataFrame, max_rows: int = MAX_BATCH_ROWS) -> DataFrame:
    """Split each distinct item into consecutive pieces, each with as many whole days as fit in one request.

    Each piece is itself a work item, with a `piece_no` and the original item's dates in `item_from` and `item_to`.
    A piece spans at least one day, so it remains oversize if a single day exceeds `max_rows`.
    """
    piece_days = expr(
        f"int(greatest(({max_rows + 1}L * agg_period - 1) div {DAY_SECONDS}, 1))"
    )
    return (
        items.distinct()
        .withColumnsRenamed({"from_date": "item_from", "to_date": "item_to"})
        .withColumn("piece_days", piece_days)
        .withColumn(
            "piece_no",
            expr(
                "explode(sequence(0, int(datediff(item_to, item_from) div piece_days)))"
            ),
        )
        .withColumn("from_date", expr("date_add(item_from, piece_no * piece_days)"))
        .withColumn(
            "to_date", expr("least(date_add(from_date, piece_days - 1), item_to)")
        )
        .withColumn(
            "row_count", estimate_row_count("from_date", "to_date", "agg_period")
        )
        .select(*WORK_ITEM_COLUMNS, "item_from", "item_to", "piece_no")
    )


def summarize_backfill_progress(
    catalog: DataFrame, backfill: Backfill, requests: DataFrame
) -> DataFrame:
    """Roll up planned and pending item and row counts by network, descriptor and section.

    `level` is the number of dimensions a row is grouped by; rolled-up dimensions are filled with * or -1.
    """
    covered_keys = (
        requests.select(*ITEM_KEY).distinct().withColumn("covered", lit(True))
    )
    items = skew_join(
        build_work_items(catalog, backfill, keep=["network"]),
        covered_keys,
        ITEM_KEY,
        "left",
    )
    totals = (
        items.fillna({"network": ""})
        .rollup("network", "v", "timeline_section")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            count("*").alias("n_items"),
            expr("count_if(covered IS NULL) AS n_pending"),
            count_distinct("id").alias("n_stations"),
            F.sum("row_count").alias("planned_rows"),
            expr("sum(if(covered IS NULL, row_count, 0)) AS pending_rows"),
        )
    )
    return totals.fillna({"network": "*", "v": "*", "timeline_section": -1}).select(
        "level", *[name for name in totals.columns if name != "level"]
    )

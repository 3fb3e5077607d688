"""Packing work items into batches that the service accepts as one request each.

The members of a batch share section, period and descriptor. No two have the same name key, or their blocks
could not be told apart in the report. The service delivers every member for the batch's whole date range,
so the size that must stay within the cap is that range times the members, not the sum of their own rows.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    get,
    least,
    lit,
    sort_array,
    struct,
)

from stationflow.functions.requests import (
    MAX_BATCH_ROWS,
    REPORT_FORMAT,
    estimate_row_count,
    request_begin,
    request_end,
)
from stationflow.functions.text import normalize_station_name
from stationflow.operators.first_fit import assign_items_to_batches
from stationflow.operators.joins import skew_join
from stationflow.operators.numbering import with_row_numbers
from stationflow.operators.planning import QUEUE_ORDER, queue_order
from stationflow.runtime import ScratchTable, materialize
from stationflow.schemas import WORK_ITEM_COLUMNS

GROUP_KEY = ["timeline_section", "agg_period", "v"]
BATCH_KEY = [*GROUP_KEY, "batch_no"]

# The items of one group that a task is handed at a time, by each packing method.
WAVE_SIZE = 250_000
SHARD_SIZE = 20_000

# Every shard leaves a batch or so partly filled. Light items get fewer shards, each enough for this many batches.
MIN_SHARD_BATCHES = 12


def pack_first_fit(
    items: DataFrame, max_rows: int = MAX_BATCH_ROWS, wave_size: int = WAVE_SIZE
) -> DataFrame:
    """Exact first-fit: in queue order, each item joins the first batch of its group that accepts it.

    Adds `oversize`, `batch_no` and `batch_pos`; the last two are null for items above `max_rows`.

    Each choice depends on all earlier ones, so groups run side by side but a large group advances in waves
    of `wave_size` items, and only its batches that still have room are carried from wave to wave. Where the
    exact order does not matter, `pack_sharded` is parallel within groups too.
    """
    return _pack(items, max_rows, wave_size, _pack_exactly)


def pack_sharded(
    items: DataFrame, max_rows: int = MAX_BATCH_ROWS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """First-fit within independent shards of each group; the columns are those of `pack_first_fit`.

    Every batch keeps both rules and the result does not depend on row order. The price is a few partly
    filled batches per shard.
    """
    return _pack(items, max_rows, shard_size, _pack_shards)


def build_batch_requests(packed: DataFrame, emails: str | Sequence[str]) -> DataFrame:
    """One request per batch: the fields of its payload, its items, its size and its `send_order`.

    Requests are ordered as their first items are in the queue. Several `emails` take turns.
    """
    senders = [emails] if isinstance(emails, str) else list(emails)
    if not senders:
        raise ValueError("at least one email address is needed")
    first_day = F.min("from_date")
    last_day = F.max("to_date")
    members = collect_list(
        struct("batch_pos", struct(*WORK_ITEM_COLUMNS).alias("item"))
    )
    batches = (
        packed.filter("NOT oversize")
        .groupBy(*BATCH_KEY)
        .agg(
            sort_array(members)["item"].alias("batch_items"),
            request_begin(first_day).alias("begin_ts"),
            request_end(last_day).alias("end_ts"),
            estimate_row_count(first_day, last_day, "agg_period", count("*")).alias(
                "est_rows"
            ),
        )
        .withColumn("head", get("batch_items", 0))
    )
    turn = ((col("send_order") - 1) % len(senders)).cast("int")
    return (
        with_row_numbers(batches, [*queue_order("head."), "batch_no"], "send_order")
        .drop("head")
        .withColumns(
            {
                "variables": array("v"),
                "stations": col("batch_items.id"),
                "email": lit(senders)[turn],
                "fmt": lit(REPORT_FORMAT),
            }
        )
    )


def _pack(
    items: DataFrame,
    max_rows: int,
    slice_size: int,
    pack_slices: Callable[[DataFrame, int, int], DataFrame],
) -> DataFrame:
    if max_rows <= 0 or slice_size <= 0:
        raise ValueError(
            "the size cap and the number of items per task must be positive"
        )
    items = materialize(items)
    oversize = col("row_count") > max_rows
    unset = lit(None).cast("int")
    waiting = items.filter(~oversize).withColumns(
        {
            "name_key": normalize_station_name("name"),
            "slice_no": lit(0),
            "batch_no": unset,
            "batch_pos": unset,
            "has_room": lit(True),
        }
    )
    packed = pack_slices(waiting, max_rows, slice_size)
    return packed.select(
        *items.columns, lit(False).alias("oversize"), "batch_no", "batch_pos"
    ).unionByName(
        items.filter(oversize).withColumn("oversize", lit(True)),
        allowMissingColumns=True,
    )


def _assign_batches(
    rows: DataFrame, keys: list[str], max_rows: int, may_open: bool = True
) -> DataFrame:
    order = (
        [("queue_pos", "ascending")]
        if "queue_pos" in rows.columns
        else list(QUEUE_ORDER)
    )
    return rows.groupBy(*keys).applyInArrow(
        lambda table: assign_items_to_batches(table, order, max_rows, may_open),
        rows.schema.toNullable(),
    )


def _rank_in_group(
    items: DataFrame, order: Sequence[Column | str], *summaries: Column
) -> DataFrame:
    """Add `rank`, counted from 0 within each group, and `summaries` of the group."""
    numbered = with_row_numbers(items, [*GROUP_KEY, *order], "rank")
    groups = numbered.groupBy(*GROUP_KEY).agg(
        F.min("rank").alias("first_rank"), *summaries
    )
    return skew_join(numbered, groups, GROUP_KEY).withColumn(
        "rank", expr("rank - first_rank")
    )


def _pack_shards(items: DataFrame, max_rows: int, shard_size: int) -> DataFrame:
    """Deal the items out in turn, so that each shard is a fair sample and gets an equal share of every name."""
    full_batches = expr("sum(greatest(row_count, 1))") / max_rows
    n_shards = ceil(least(count("*") / shard_size, full_batches / MIN_SHARD_BATCHES))
    ranked = _rank_in_group(
        items, ["name_key", *queue_order()], n_shards.alias("n_shards")
    )
    sharded = ranked.withColumn("slice_no", expr("int(rank % n_shards)")).select(
        *items.columns
    )
    return _renumber_batches(
        materialize(_assign_batches(sharded, [*GROUP_KEY, "slice_no"], max_rows))
    )


def _pack_exactly(items: DataFrame, max_rows: int, wave_size: int) -> DataFrame:
    """Groups that fit one wave need no ranking; the batches are the same either way."""
    if items.groupBy(*GROUP_KEY).count().filter(col("count") > wave_size).isEmpty():
        return _assign_batches(items, GROUP_KEY, max_rows)
    return _renumber_batches(_pack_waves(items, max_rows, wave_size))


def _pack_waves(items: DataFrame, max_rows: int, wave_size: int) -> DataFrame:
    """Offer each wave to the batches with room, oldest first, and let what is left over open new ones."""
    ranked = _rank_in_group(
        items, ["queue_pos"] if "queue_pos" in items.columns else queue_order()
    )
    sliced = ranked.withColumn("slice_no", expr(f"int(rank div {wave_size})")).select(
        *items.columns
    )
    waves = ScratchTable(sliced, "slice_no").rows
    slice_no = col("slice_no")
    full, with_room = [], waves.limit(0)
    for wave in range(waves.agg(F.max(slice_no)).first()[0] + 1):
        waiting = waves.filter(slice_no == wave)
        page = []
        is_last = False
        while not is_last:
            page, is_last = _next_wave_page(
                with_room.filter(slice_no > max(page, default=-1)), waiting, wave_size
            )
            offered = with_room.filter(slice_no.isin(page))
            passed_over = with_room.filter(~slice_no.isin(page))
            step = materialize(
                _assign_batches(
                    offered.unionByName(waiting), GROUP_KEY, max_rows, may_open=is_last
                )
            )
            waiting = step.filter("batch_no IS NULL")
            placed = step.filter("batch_no IS NOT NULL")
            full.append(placed.filter("NOT has_room"))
            with_room = materialize(
                passed_over.unionByName(placed.filter("has_room")).hint(
                    "rebalance", "slice_no"
                )
            )
    return reduce(DataFrame.unionByName, [*full, with_room])


def _next_wave_page(
    members: DataFrame, waiting: DataFrame, page_size: int
) -> tuple[list[int], bool]:
    """The next waves whose batches the `waiting` items must try, and whether these are the last such waves.

    A page holds about `page_size` members per group. One page is enough unless a very common name keeps many
    batches open. Then soon only items of that name are left waiting, and batches that have it are passed over.
    """
    names = waiting.groupBy(*GROUP_KEY).agg(
        expr(
            "if(count(name_key) = count(*) AND min(name_key) = max(name_key), min(name_key), NULL) AS only_name"
        )
    )
    per_wave = (
        skew_join(members, names.withColumn("waits", lit(True)), GROUP_KEY, "left")
        .groupBy(*GROUP_KEY, "slice_no")
        .agg(
            count("*").alias("size"),
            expr(
                "count_if(waits AND batch_pos = 0) > count_if(name_key = only_name) AS may_accept"
            ),
        )
        .groupBy("slice_no")
        .agg(F.max("size").alias("size"), bool_or("may_accept").alias("may_accept"))
    )
    to_try = sorted(per_wave.filter("may_accept").collect())
    held_before = accumulate((wave.size for wave in to_try), initial=0)
    page = [
        wave.slice_no for wave, held in zip(to_try, held_before) if held < page_size
    ]
    return page, len(page) == len(to_try)


def _renumber_batches(packed: DataFrame) -> DataFrame:
    """Turn batch numbers that restart in every slice into one sequence per group."""
    earlier = Window.partitionBy(*GROUP_KEY).orderBy("slice_no")
    offsets = (
        packed.groupBy(*GROUP_KEY, "slice_no")
        .agg((F.max("batch_no") + 1).alias("n_batches"))
        .withColumn("offset", F.sum("n_batches").over(earlier) - col("n_batches"))
    )
    return packed.join(offsets, [*GROUP_KEY, "slice_no"]).withColumn(
        "batch_no", expr("int(batch_no + offset)")
    )

"""Sequential first-fit batch packing, run by a single task on one bounded slice of the queue."""

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa

from stationflow.functions.times import DAY_SECONDS


@dataclass(slots=True)
class Batch:
    """A batch, identified by the slice that created it and its number in that slice. Dates are in epoch days."""

    slice_no: int
    batch_no: int
    first_day: int
    last_day: int
    size: int = 0

    def load_with(self, first_day: int, last_day: int) -> int:
        """Return the load in series-days if an item with this range were added. All items use the combined range."""
        return (max(self.last_day, last_day) - min(self.first_day, first_day) + 1) * (
            self.size + 1
        )


class FirstFitPacker:
    """First-fit bin packer that searches batches in creation order.

    Batches only grow, so a rejection is permanent. Rejections are cached as skip pointers from a batch's index to
    the next candidate, which keeps the search fast even when a third of the items share one name.
    """

    def __init__(self, max_load: int) -> None:
        self.max_load = max_load
        self.batches: list[Batch] = []
        self.past_full: dict[int, int] = {}
        self.past_name: dict[str, dict[int, int]] = defaultdict(dict)
        self.first_for_days: dict[tuple[int, int], int] = {}

    def find(self, name: str | None, day_range: tuple[int, int]) -> int:
        """Return the index of the first batch that accepts the item, or the number of batches if none does."""
        index = self.first_for_days[day_range] = self._with_room(
            self.first_for_days.get(day_range, 0), day_range
        )
        name_skips = self.past_name.get(name, {})
        while index in name_skips:
            index = self._with_room(
                _follow_skip_pointers(name_skips, index, self.past_full), day_range
            )
        return index

    def add(self, index: int, name: str | None, day_range: tuple[int, int]) -> int:
        """Add an item to the batch at `index` and return its position in that batch."""
        batch = self.batches[index]
        batch.first_day, batch.last_day = min(batch.first_day, day_range[0]), max(
            batch.last_day, day_range[1]
        )
        batch.size += 1
        if name is not None:
            self.past_name[name][index] = index + 1
        if batch.load_with(*day_range) > self.max_load:
            self.past_full[index] = index + 1
        return batch.size - 1

    def _with_room(self, index: int, day_range: tuple[int, int]) -> int:
        index = _follow_skip_pointers(self.past_full, index)
        while (
            index < len(self.batches)
            and self.batches[index].load_with(*day_range) > self.max_load
        ):
            index = _follow_skip_pointers(self.past_full, index + 1)
        return index


def _follow_skip_pointers(
    skips: dict[int, int], index: int, other_skips: dict[int, int] | None = None
) -> int:
    """Follow both sets of skip pointers from `index` to the final index, applying path compression to `skips`."""
    visited = []
    while index in skips:
        visited.append(index)
        index = (
            _follow_skip_pointers(other_skips, skips[index])
            if other_skips
            else skips[index]
        )
    for start in visited:
        skips[start] = index
    return index


def assign_items_to_batches(
    items: pa.Table, order: list[tuple[str, str]], max_rows: int, allow_new: bool
) -> pa.Table:
    """Assign each pending item of one group, in `order`, to the first batch that accepts it.

    Rows that already have a `batch_no` belong to existing batches with spare capacity. An item that fits no
    batch starts a new one if `allow_new` is set, and otherwise stays unassigned. `has_room` marks the items in
    batches that could take another item.
    """
    items = items.sort_by(
        [(name, "ascending") for name in ("slice_no", "batch_no", "batch_pos")] + order
    )
    period = items["agg_period"][0].as_py()
    packer = FirstFitPacker(max_load=((max_rows + 1) * period - 1) // DAY_SECONDS)
    day_ranges = zip(
        *[items[name].cast(pa.int32()).to_pylist() for name in ("from_date", "to_date")]
    )
    item_fields = zip(
        *[
            items[name].to_pylist()
            for name in ("name_key", "slice_no", "batch_no", "batch_pos")
        ]
    )

    assignments, n_created = [], 0
    for day_range, (name, slice_no, batch_no, batch_pos) in zip(
        day_ranges, item_fields
    ):
        if batch_no is None:
            index = packer.find(name, day_range)
            if index == len(packer.batches) and allow_new:
                packer.batches.append(Batch(slice_no, n_created, *day_range))
                n_created += 1
        else:
            if batch_pos == 0:
                packer.batches.append(Batch(slice_no, batch_no, *day_range))
            index = len(packer.batches) - 1
        if index < len(packer.batches):
            batch = packer.batches[index]
            assignments.append(
                (
                    batch.slice_no,
                    batch.batch_no,
                    packer.add(index, name, day_range),
                    index,
                )
            )
        else:
            assignments.append((slice_no, None, None, None))

    slice_nos, batch_nos, positions, indices = zip(*assignments)
    updated_columns = {
        "slice_no": pa.array(slice_nos, pa.int32()),
        "batch_no": pa.array(batch_nos, pa.int32()),
        "batch_pos": pa.array(positions, pa.int32()),
        "has_room": pa.array([index not in packer.past_full for index in indices]),
    }
    return pa.table(
        {name: updated_columns.get(name, items[name]) for name in items.column_names}
    )

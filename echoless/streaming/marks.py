"""Offset high-water marks, used to find which batches of a table may contain a given offset.

Each batch saves the highest offset seen so far per partition. The marks never decrease, so a binary search finds the
first batch that reached an offset. Records fetched in order are above all marks and need no lookup.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.sources.folders import Folder, find_first_missing_number

# Bounds the metadata size. Partitions that hash to the same bucket share a mark, which only widens their lookups.
NUM_OFFSET_BUCKETS = 1 << 16


class OffsetRange(NamedTuple):
    """A batch's offset range and row count within one hash bucket (``lane``)."""

    lane: str
    lowest: int
    highest: int
    n_rows: int


def get_offset_ranges(records: DataFrame) -> list[OffsetRange]:
    """Return the offset range of each bucket, ignoring records with null offsets."""
    bucket = F.pmod(
        F.hash("topic").cast("long") + F.zeroifnull("partition_no"),
        F.lit(NUM_OFFSET_BUCKETS),
    ).cast("string")
    by_bucket = records.filter("offset_no IS NOT NULL").groupBy(bucket)
    return [
        OffsetRange(*row)
        for row in by_bucket.agg(
            F.min("offset_no"), F.max("offset_no"), F.count("*")
        ).collect()
    ]


class HighWaterMarks:
    """A table's high-water marks, stored as numbered metadata entries in ``folder``."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def announce(self, label: str, offset_ranges: Sequence[OffsetRange]) -> list[str]:
        """Advance the marks before batch ``label`` is written. Return the other batches whose offsets may overlap."""
        while True:
            entry_no = find_first_missing_number(self._entry)
            marks = self._entry(entry_no - 1).note()["marks"] if entry_no else {}
            marks |= {
                r.lane: max(r.highest, marks.get(r.lane, r.highest))
                for r in offset_ranges
            }
            if self._entry(entry_no).publish(None, {"label": label, "marks": marks}):
                break
        first_candidate = bisect_left(
            range(entry_no), True, key=lambda n: self._reaches(n, offset_ranges)
        )
        return sorted(
            {self._entry(n).note()["label"] for n in range(first_candidate, entry_no)}
            - {label}
        )

    def _reaches(self, entry_no: int, offset_ranges: Sequence[OffsetRange]) -> bool:
        marks = self._entry(entry_no).note()["marks"]
        return any(r.lane in marks and marks[r.lane] >= r.lowest for r in offset_ranges)

    def _entry(self, entry_no: int) -> Folder:
        return self._folder / f"entry={entry_no}"

"""Deduplication rules."""

from __future__ import annotations

from dataclasses import dataclass, replace

from echoless.functions.time import HOUR_MS, MINUTE_MS
from echoless.model import ARRIVAL_ORDER

DEFAULT_WINDOW_MS = 5 * MINUTE_MS
DEFAULT_RETENTION_MS = HOUR_MS


@dataclass(frozen=True)
class DedupRule:
    """A record is a duplicate if an earlier arrival with the same id has an event time within the window around it.

    The window is centred, so a five-minute window extends 150 seconds each way. Every record with an id and an event
    time, even a duplicate, adds an entry to the deduplication state (a *sighting*), so an id that keeps repeating is
    emitted only once. The first record to arrive is kept, not the one with the earliest event time. Records with a
    null id or event time are always kept and never suppress other records.

    Attributes:
        event_id: the column to deduplicate on, of any type that Spark can group by.
        time: the event time column.
        order: the columns that define arrival order. If a retention is set, they must be unique within a scope.
        scope: additional columns that must match, using null-safe equality.
        window_ms: the total window width. If it is odd, the extra millisecond falls after the event time.
        retention_ms: the TTL of a state entry, or None for no expiry. A record whose matches have all expired is kept.
        arrival_time: the column used to measure retention; it must be non-decreasing in ``order``. If None, an
            entry's event time is compared with the scope's stream time (its *clock*): the maximum event time of any
            earlier entry in the scope.
    """

    event_id: str = "rec_value"
    time: str = "event_ts"
    order: tuple[str, ...] = ARRIVAL_ORDER
    scope: tuple[str, ...] = ()
    window_ms: int = DEFAULT_WINDOW_MS
    retention_ms: int | None = None
    arrival_time: str | None = None

    def __post_init__(self) -> None:
        if self.window_ms < 1:
            raise ValueError(f"the window must be at least 1 ms, not {self.window_ms}")
        if self.retention_ms is not None and self.retention_ms < 0:
            raise ValueError(
                f"the retention must not be negative, but is {self.retention_ms}"
            )
        if self.arrival_time and self.retention_ms is None:
            raise ValueError("an arrival time is only used together with a retention")

    @property
    def before(self) -> int:
        """How far the window extends before the event time, in milliseconds."""
        return self.window_ms // 2

    @property
    def after(self) -> int:
        """How far the window extends after the event time, in milliseconds."""
        return self.window_ms - self.before

    @property
    def has_clock(self) -> bool:
        """Whether state expires by stream time, the maximum event time seen so far."""
        return self.retention_ms is not None and not self.arrival_time

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that form the deduplication key."""
        return (self.event_id, *self.scope)

    @property
    def sighting_columns(self) -> list[str]:
        """The columns that must be stored in the deduplication state."""
        return list(
            dict.fromkeys((*self.keys, self.time, self.arrival_time or self.time))
        )

    @property
    def columns(self) -> list[str]:
        """All columns needed to decide whether a record is a duplicate."""
        return list(dict.fromkeys((*self.sighting_columns, *self.order)))

    def within(self, *scope: str) -> DedupRule:
        """Return a copy of this rule that also requires the given columns to match."""
        return replace(self, scope=(*self.scope, *scope))

    def per_partition(self) -> DedupRule:
        """Return a copy of this rule that deduplicates within each topic partition, in offset order."""
        return replace(self.within("partition_no"), order=("offset_no",))

    def expiring(
        self, retention_ms: int = DEFAULT_RETENTION_MS, arrival_time: str | None = None
    ) -> DedupRule:
        """Return a copy of this rule whose state entries expire after ``retention_ms``."""
        return replace(self, retention_ms=retention_ms, arrival_time=arrival_time)


# Deduplicates within each partition. State entries expire one hour behind the partition's maximum event time.
PARTITION_RULE = DedupRule().per_partition().expiring()
# Deduplicates across partitions. State entries expire one hour after arrival.
ARRIVAL_RULE = DedupRule().expiring(arrival_time="arrived_ts")

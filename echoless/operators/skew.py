"""Hot key detection and salted joins for skewed data.

Hot keys, which have too many rows for one task, are detected from a small sample. The sample only affects
partitioning: every row is processed, and the result is the same whichever keys are detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.settings import (
    SPLITS_PER_GROUP,
    get_max_broadcast_rows,
    get_rows_per_group,
)

# Any key outside the top 50,000 accounts for less than 1/50,000 of the rows.
MAX_HOT_KEYS = 50_000
MAX_SALT_BUCKETS = 4_096
SAMPLED_ROWS_PER_GROUP = 30


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, as a mapping from key hash to number of salt buckets. Falsy if there are none."""

    columns: Sequence[Column | str]
    slices: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def with_slices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        if not self:
            return df.withColumn(output_col, F.lit(1))
        table = pa.table(
            {"_crowd": list(self.slices), output_col: list(self.slices.values())}
        )
        bucket_counts = F.broadcast(
            df.sparkSession.createDataFrame(table)
        )  # At most MAX_HOT_KEYS rows.
        joined = df.join(
            bucket_counts, F.xxhash64(*self.columns) == F.col("_crowd"), "left"
        )
        return joined.drop("_crowd").fillna({output_col: 1})

    def separate(
        self, df: DataFrame, only_if: str = "true"
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (regular, hot) rows. Hot rows have a hot key and meet the SQL condition ``only_if``."""
        annotated = self.with_slices(df, "_slices")
        is_hot = F.expr(f"_slices > 1 AND {only_if}")
        return annotated.filter(~is_hot).drop("_slices"), annotated.filter(is_hot).drop(
            "_slices"
        )

    def scatter(
        self, df: DataFrame, identity: Sequence[str], salt_col: str
    ) -> DataFrame:
        """Assign each row to a salt bucket. The salt hashes ``identity``, so it is stable across task retries."""
        return self.with_slices(df, salt_col).withColumn(
            salt_col, F.pmod(F.xxhash64(*identity), F.col(salt_col))
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self.with_slices(df, salt_col).withColumn(
            salt_col, F.expr(f"explode(sequence(0L, {salt_col} - 1L))")
        )


NO_HOT_KEYS = HotKeys((), {})


def draw_sample(df: DataFrame, rows_per_group: int | None = None) -> DataFrame:
    """Sample about SAMPLED_ROWS_PER_GROUP of every ``rows_per_group`` rows. Cache the result to reuse it."""
    if df.isStreaming:
        raise ValueError(
            "the operators take stored rows; for a stream, use a job from echoless.streaming"
        )
    rows_per_group = rows_per_group or get_rows_per_group(df.sparkSession)
    return df.sample(
        get_sampled_rows_per_group(df, rows_per_group) / rows_per_group, seed=0
    )


def get_sampled_rows_per_group(
    sample: DataFrame, rows_per_group: int | None = None
) -> int:
    """Return the expected number of sampled rows for a group of ``rows_per_group`` rows."""
    return min(
        SAMPLED_ROWS_PER_GROUP,
        rows_per_group or get_rows_per_group(sample.sparkSession),
    )


def estimate_row_count(sample: DataFrame) -> int:
    """Estimate the row count of the DataFrame that ``sample`` was drawn from."""
    return (
        sample.count()
        * get_rows_per_group(sample.sparkSession)
        // get_sampled_rows_per_group(sample)
    )


def find_hot_keys_in_sample(
    sample: DataFrame,
    columns: Sequence[Column | str],
    rows_per_group: int | None = None,
) -> HotKeys:
    """Find hot keys as in ``find_hot_keys``, using an existing sample."""
    threshold = get_sampled_rows_per_group(sample, rows_per_group)
    key_counts = sample.groupBy(F.xxhash64(*columns)).count()
    top_keys = (
        key_counts.filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    bucket_counts = {
        key_hash: min(SPLITS_PER_GROUP * count // threshold, MAX_SALT_BUCKETS)
        for key_hash, count in top_keys.collect()
    }
    return HotKeys(tuple(columns), bucket_counts)


def find_hot_keys(
    df: DataFrame, columns: Sequence[Column | str], rows_per_group: int | None = None
) -> HotKeys:
    """Find the keys, defined by ``columns``, that have more than about ``rows_per_group`` rows."""
    return find_hot_keys_in_sample(
        draw_sample(df, rows_per_group), columns, rows_per_group
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
    crowds: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame with a lookup table that has few rows per join key.

    Rows with a hot key are salted by their ``identity`` columns, and the matching lookup rows are replicated to each
    salt bucket. Pass precomputed hot keys as ``crowds`` if ``df`` is expensive to sample and a cheaper table has the
    same hot keys.
    """
    crowds = find_hot_keys(df, on) if crowds is None else crowds
    if crowds:
        df, lookup, on = (
            crowds.scatter(df, identity, "_slice"),
            crowds.replicate(lookup, "_slice"),
            [*on, "_slice"],
        )
    key_aliases = {name: f"_lookup_{name}" for name in on}
    predicates = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    if condition:
        predicates.append(F.expr(condition))
    return df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(and_, predicates), how
    ).drop("_slice", *key_aliases.values())


def prefilter_by_hash(
    df: DataFrame, row_hash: Column, target_hashes: DataFrame, n_hashes: int
) -> DataFrame:
    """Reduce a later shuffle by semi-joining on ``target_hashes``, if ``n_hashes`` is within the broadcast limit.

    Otherwise all rows are returned, so callers must not rely on this filter for correctness.
    """
    if n_hashes > get_max_broadcast_rows(df.sparkSession):
        return df
    return df.join(
        F.broadcast(target_hashes.toDF("_wanted")),
        row_hash == F.col("_wanted"),
        "left_semi",
    )

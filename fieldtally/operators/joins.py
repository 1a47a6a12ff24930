"""Join helpers that handle data skew."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from fieldtally.sizing import can_broadcast, get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000

# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution (AQE).
_MAX_HOT_KEYS = 1_000
_SALT_BUCKETS_PER_TASK = 4


def key_hash(*keys: Column | str) -> Column:
    """Hash the keys for use as a leading sort column, where only grouping matters and order does not.

    Spark resolves most sort comparisons on the first eight bytes of the first key. Channels and IDs with
    a common prefix rarely differ in those bytes, but their hashes do.
    """
    return xxhash64(*keys)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality.

    The join does not share its partitioning with any adjacent aggregate or window. It therefore reads
    directly from its own two shuffles, which AQE requires in order to split a skewed partition.
    """
    hashed_key = key_hash(*keys)
    return _join_on_salted_key(
        rows.withColumn("_route", hashed_key),
        other.withColumn("_route", hashed_key),
        keys,
        how,
    )


class HotKeys:
    """Detect skewed keys: those holding at least half as many rows as an average shuffle partition.

    They are computed lazily with a frequent-items sketch, covering all ``key_sets`` in one scan of the
    key columns and without a shuffle.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = rows
        self._key_sets = key_sets

    @cached_property
    def hashes(self) -> list[int]:
        top_k_exprs = (
            call_function("approx_top_k", key_hash(*keys), lit(_MAX_HOT_KEYS))
            for keys in self._key_sets
        )
        n_rows, top_keys = self._rows.agg(F.count("*"), concat(*top_k_exprs)).first()
        n_partitions = get_shuffle_partitions(self._rows.sparkSession)
        # A key with fewer rows than there are partitions is not worth salting, whatever its share.
        return [
            hash_value
            for hash_value, count in top_keys
            if count >= max(n_rows / n_partitions / 2, n_partitions)
        ]


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: Column | str,
    hot: HotKeys | None = None,
    other_salt: str | None = None,
) -> DataFrame:
    """Run a ``null_safe_join`` (inner, left, semi or anti) that handles skewed keys in ``rows``.

    ``other`` is broadcast if it is within the broadcast threshold. Otherwise each hot key's rows are
    distributed across salt buckets by the ``salt`` column, and that key's rows in ``other`` are
    replicated to every bucket. The salt is deterministic, so a retried task partitions rows identically.

    Pass ``hot`` to detect hot keys from a cheaper DataFrame with the same keys as ``rows``. With
    ``other_salt``, keys that are hot only in ``other`` are salted there and replicated in ``rows``,
    which is valid only for inner joins.
    """
    if other_salt and how != "inner":
        raise ValueError(f"A {how} join cannot copy its left rows to several lanes.")
    if can_broadcast(other):
        return null_safe_join(rows, broadcast(other), keys, how)
    left_hot_keys = (hot or HotKeys(rows, keys)).hashes
    right_hot_keys = (
        [
            hash_value
            for hash_value in HotKeys(other, keys).hashes
            if hash_value not in left_hot_keys
        ]
        if other_salt
        else []
    )
    salted_left = _add_salted_key(
        rows, keys, salt, dealt=left_hot_keys, copied=right_hot_keys
    )
    return _join_on_salted_key(
        salted_left,
        _add_salted_key(
            other, keys, other_salt, dealt=right_hot_keys, copied=left_hot_keys
        ),
        keys,
        how,
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Collect a narrow aggregate and mark it for broadcast, or return it unchanged if it exceeds ``max_rows``.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side of
    a join before discovering that the shuffle was unnecessary.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def distinct_periods(rows: DataFrame, column: str) -> Column:
    """Return a column's distinct days (or waves) as a sorted array, in a scalar subquery usable in any DataFrame.

    The array's length is bounded by the date range, regardless of the row count.
    """
    return rows.agg(sort_array(collect_set(column))).scalar()


def _add_salted_key(
    rows: DataFrame,
    keys: Sequence[str],
    salt: Column | str | None,
    dealt: list[int],
    copied: list[int],
) -> DataFrame:
    """Add the ``_route`` join key, which combines the key hash with a salt bucket.

    Keys in ``dealt`` are bucketed by ``salt``, keys in ``copied`` are replicated to every bucket, and all
    other keys use bucket 0.
    """
    n_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    hashed_key = key_hash(*keys)
    bucket = lit(0)
    if copied:
        max_bucket = when(hashed_key.isin(copied), n_buckets - 1).otherwise(0)
        rows = rows.withColumn("_route", explode(sequence(bucket, max_bucket)))
        bucket = col("_route")
    if dealt:
        bucket = when(
            hashed_key.isin(dealt), pmod(xxhash64(salt), lit(n_buckets))
        ).otherwise(bucket)
    return rows.withColumn("_route", hashed_key.bitwiseXOR(bucket))


def _join_on_salted_key(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    left_dtypes = dict(rows.dtypes)
    right_dtypes = dict(other.dtypes)
    if any(left_dtypes[key] != right_dtypes[key] for key in keys):
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides to hash alike."
        )
    key_aliases = {key: f"_other_{key}" for key in ["_route", *keys]}
    join_condition = " AND ".join(
        f"`{key}` <=> `{other_key}`" for key, other_key in key_aliases.items()
    )
    return rows.join(
        other.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop("_route", *key_aliases.values())

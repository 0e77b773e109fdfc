"""Equi-joins on skewed keys, and joins between a small batch and a large table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from martwright.sources.scratch import materialize
from martwright.sources.sizes import is_large, can_broadcast, is_auto_broadcastable

_SAMPLE_FRACTION = 0.01
_MAX_KEY_RANGES = 128
_MAX_PREFIX_LENGTH = 24


def prepare_hot_key_input(df: DataFrame) -> DataFrame:
    """Materialize a sample of a large input so that chained joins scan it once to find hot keys.

    Small inputs are returned unchanged.
    """
    return materialize(df.sample(_SAMPLE_FRACTION, seed=0)) if is_large(df) else df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would fill over half a shuffle partition, with their salt bucket counts.

    The number of hot keys is at most twice the number of shuffle partitions. For large inputs, key
    frequencies are estimated from a 1% sample, which affects bucket counts but not join results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = df.select(*keys)
    if is_large(keys_df):
        keys_df = keys_df.sample(_SAMPLE_FRACTION, seed=0)
    key_counts = keys_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    row_fraction = F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    num_buckets = F.ceil(row_fraction * 8 * num_partitions).cast("int")
    bucket_counts = key_counts.select(
        F.struct(*keys).alias("_hot"), num_buckets.alias("_pieces")
    )
    return bucket_counts.filter(F.col("_pieces") > 4)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted_on: DataFrame | None = None,
    sent_bytes: int = 0,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` of any size.

    Spark broadcasts a small lookup automatically. Otherwise hot keys, including null, are salted,
    and only their lookup rows are replicated to every salt bucket. When chaining joins, pass the
    original input as ``counted_on`` so that hot key detection does not recompute the earlier
    joins. A lookup of up to ``sent_bytes`` is broadcast even if it exceeds the session's
    auto-broadcast threshold.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched lookup rows of hot keys"
        )
    if is_auto_broadcastable(lookup):
        return df.join(lookup, list(keys), how)
    if sent_bytes and can_broadcast(lookup, sent_bytes):
        return df.join(F.broadcast(lookup), list(keys), how)
    hot_keys = materialize(
        find_hot_keys(df if counted_on is None else counted_on, keys)
    )
    if hot_keys.isEmpty():
        return df.join(lookup, list(keys), how)

    def add_bucket_counts(side_df: DataFrame) -> DataFrame:
        return side_df.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot"), "left"
        )

    num_buckets = F.coalesce("_pieces", F.lit(1))
    # Derive the salt from the row's content so that it is deterministic across task retries.
    salt = F.pmod(F.hash(*df.columns), num_buckets)
    salted_df = add_bucket_counts(df).select(*df.columns, salt.alias("_piece"))
    replicated_lookup = add_bucket_counts(lookup).select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_piece"),
    )
    return salted_df.join(replicated_lookup, [*keys, "_piece"], how).drop("_piece")


def _key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build a range predicate that covers the batch's keys and can be pushed down to a scan.

    Keys are grouped by the longest bit or character prefix that ``_MAX_KEY_RANGES`` allows. An
    outlier, such as a single old key, gets its own range instead of widening that of the new keys.
    """
    match batch.schema[key].dataType:
        case IntegralType():
            prefixes = [
                F.shiftright(F.col(key).cast("long"), bits) for bits in range(0, 64, 4)
            ]
        case StringType():
            prefixes = [
                F.substring(key, 1, length)
                for length in range(_MAX_PREFIX_LENGTH, -1, -1)
            ]
        case _:
            prefixes = [F.lit("")]
    levels = batch.select(F.posexplode(F.array(*prefixes))).groupBy("pos")
    counts = levels.agg(F.approx_count_distinct("col")).collect()
    finest_level = min(
        (level for level, count in counts if count <= _MAX_KEY_RANGES), default=0
    )
    key_ranges = (
        batch.groupBy(prefixes[finest_level]).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(
        or_,
        (F.col(key).between(low, high) for _, low, high in key_ranges),
        F.lit(False),
    )


def prune_by_key_range(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the batch's key ranges. Small tables are returned unchanged."""
    return table.filter(_key_range_predicate(batch, key)) if is_large(table) else table


def semi_join_batch(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose keys appear in ``batch``.

    Spark can broadcast a small batch for this semi join, but not as the left side of a left or
    anti join, which would shuffle the table. For a large table, the batch's key ranges are also
    pushed down to the scan, which skips all other pages if the table is sorted by the first key.
    """
    batch_keys = batch.select(*keys)
    return prune_by_key_range(table, batch_keys, keys[0]).join(
        batch_keys, list(keys), "semi"
    )


def find_new_rows(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in ``table``. The batch must have one row per key."""
    existing = table.select(key)
    return batch.join(
        semi_join_batch(existing, batch, [key]) if is_large(existing) else existing,
        key,
        "anti",
    )

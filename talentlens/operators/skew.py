"""Joins that tolerate skewed keys regardless of the session configuration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from talentlens.operators.sizing import BROADCAST_ROWS, has_at_most_rows, is_small

_BROADCAST_BYTES = 16 << 20

# Target rows per salt bucket, maximum buckets per hot key, and maximum number of keys to salt.
_LANE_ROWS = 10_000
_MAX_SALT_BUCKETS = 1 << 16
_MAX_HOT_KEYS = 100_000

# Without per-key counts, every key gets one salt bucket per core, up to this limit.
_MAX_SALTS = 256


def fits_broadcast(table: DataFrame) -> bool:
    """Check a materialized table's row count and, for variable-width rows, its size in bytes."""
    if not has_at_most_rows(table, BROADCAST_ROWS):
        return False
    if not any(
        type_name in table.schema.simpleString()
        for type_name in ("string", "binary", "array")
    ):
        return True
    size_bytes = table.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0]
    return (size_bytes or 0) <= _BROADCAST_BYTES


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the broadcast limits."""
    return broadcast(table) if fits_broadcast(table) else table


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Column | str,
    member: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a much smaller lookup that is replicated for each salt bucket.

    Every key is salted with a hash of the row's ``member`` value. ``rows`` may be a streaming
    DataFrame.
    """
    num_salts = min(rows.sparkSession.sparkContext.defaultParallelism, _MAX_SALTS)
    salted = rows.withColumn("_lane", pmod(F.hash(member), lit(num_salts)))
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    # Force a sort-merge join: Spark underestimates the exploded size and would broadcast it.
    replicated = lookup.withColumn("_lane", all_salts).hint("merge")
    if isinstance(on, str):
        return salted.join(replicated, [on, "_lane"], how).drop("_lane")
    return salted.join(
        replicated, on & (salted["_lane"] == replicated["_lane"]), how
    ).drop("_lane")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Column | str,
    member: Column | str,
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Broadcast join a small lookup, or use ``join_salted``. ``small`` overrides the size check."""
    if is_small(lookup) if small is None else small:
        return rows.join(broadcast(lookup), on, how)
    return join_salted(rows, lookup, on, member, how)


def join_with_hot_key_salting(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    member: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle join to ``groups``, which has one row per key with its row count in ``members``.

    Hot keys are salted with a hash of the row's ``member`` value. Only the hashes of a bounded
    number of the hottest keys are broadcast; any other key holds a negligible fraction of the
    rows. ``groups`` is read several times.
    """
    hot_keys = (
        groups.filter(col("members") > _LANE_ROWS)
        .groupBy(xxhash64(key).alias("_hash"))
        .agg(ceil(F.max("members") / _LANE_ROWS).alias("_lane"))
        .orderBy(desc("_lane"), "_hash")
        .limit(_MAX_HOT_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_hash", xxhash64(key))
        return hashed.join(broadcast(hot_keys), "_hash", "left").withColumn(
            "_lane", salt
        )

    num_salts = least(coalesce("_lane", lit(1)), lit(_MAX_SALT_BUCKETS))
    salted = with_salt(rows, pmod(xxhash64(member), num_salts))
    replicated = with_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [key, "_lane"], how).drop(
        "_hash", "_lane"
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    member: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join materialized ``groups`` if it fits, or use ``join_with_hot_key_salting``."""
    if fits_broadcast(groups):
        return rows.join(broadcast(groups), key, how)
    return join_with_hot_key_salting(rows, groups, key, member, how)

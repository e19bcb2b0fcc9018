"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.names import col

BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_aware_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension table with one row per key, avoiding partition skew from hot keys.

    The dimension is broadcast if its measured size is small enough. Otherwise both sides are shuffled: facts with hot
    keys are salted by the hash of ``spread_by``, and their dimension rows are replicated once per salt. If the facts
    are expensive to compute, pass their source DataFrame as ``hot_in`` to detect hot keys there instead.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return salted_lookup(facts, dimension, key, spread_by, how, hot_in)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join like ``skew_aware_lookup`` but skip the size check, for a dimension known to be too large to broadcast."""
    n_salts = max(2, shuffle_partitions(facts))
    is_hot = F.xxhash64(key).isin(
        _hot_key_hashes(
            facts if hot_in is None else hot_in, key, min(n_salts, MAX_HOT_KEYS)
        )
    )
    salt = F.when(is_hot, F.pmod(F.xxhash64(spread_by), n_salts).cast("int")).otherwise(
        0
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    salted = facts.withColumn("_salt", salt)
    return salted.join(
        dimension.withColumn("_salt", F.explode(salts)), [key, "_salt"], how
    ).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, serialised as JSON, is at most ``BROADCAST_BYTES``."""
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_hashes(facts: DataFrame, key: str, max_keys: int) -> list[int]:
    """Return up to ``max_keys`` key hashes, covering every key (including null) with over 1/max_keys of the rows."""
    hashes = facts.select(F.xxhash64(key).alias("hash"))
    return hashes.stat.freqItems(["hash"], support=1 / max_keys).first()[0]

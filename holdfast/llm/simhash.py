"""Column expressions for SimHash fingerprints and multi-index Hamming search."""

from collections import deque
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BLOCKS = 4
BLOCK_BITS = 64 // N_BLOCKS


def with_fingerprint(df: DataFrame, features_col: str, max_features: int) -> DataFrame:
    """Add a SimHash ``fingerprint`` column computed from an array of at most ``max_features`` 64-bit hashes.

    A fingerprint bit is set if it is set in more than half of the hashes. The majority vote runs on all 64 bits in
    parallel using bitwise full adders, which compiles to a few machine instructions per hash.
    """
    input_cols = df.columns
    # Pad missing features with alternating all-zero and all-one words, so majorities are unchanged and ties give 0.
    padding = [F.lit(-(i % 2)).cast("long") for i in range(max_features | 1)]
    votes = [
        F.coalesce(F.get(features_col, i), default) for i, default in enumerate(padding)
    ]
    threshold = len(votes) // 2 + 1
    while threshold > 1:
        carries = _carry_bits(
            [*votes, F.lit(-1).cast("long")] if threshold % 2 else votes
        )
        df = df.select(
            *input_cols, *(carry.alias(f"carry_{i}") for i, carry in enumerate(carries))
        )
        votes = [F.col(name) for name in df.columns[len(input_cols) :]]
        threshold = (threshold + 1) // 2
    return df.select(
        *input_cols,
        reduce(lambda acc, vote: acc.bitwiseOR(vote), votes).alias("fingerprint"),
    )


def block_keys(fingerprint: Column, group_id: Column) -> Column:
    """Return one join key per fingerprint block. Keys only match within the same integer ``group_id``."""
    keys = []
    for block in range(N_BLOCKS):
        bits = F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(
            2**BLOCK_BITS - 1
        )
        keys.append(
            F.shiftleft(group_id.cast("long"), 32)
            .bitwiseOR(bits)
            .bitwiseOR(block << BLOCK_BITS)
        )
    return F.array(*keys)


def nearby_block_keys(fingerprint: Column, group_id: Column, radius: int) -> Column:
    """Return probe keys that match at least one ``block_keys`` key of every fingerprint within the Hamming radius.

    If two fingerprints differ in at most ``radius`` bits, some block differs in at most ``radius // N_BLOCKS`` bits.
    """
    keys = block_keys(fingerprint, group_id)
    masks = F.lit(block_flips(radius))
    return F.flatten(
        F.transform(
            keys, lambda key: F.transform(masks, lambda mask: key.bitwiseXOR(mask))
        )
    )


def block_flips(radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius // N_BLOCKS`` bits of a block."""
    bit_sets = (
        bits
        for count in range(radius // N_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


def _carry_bits(votes: Sequence[Column]) -> list[Column]:
    """Add the votes bitwise and return the carry words, in which each bit is set half as often, rounded down."""
    pending, carries = deque(votes), []
    while len(pending) > 2:
        first, second, third = (pending.popleft() for _ in range(3))
        partial_sum = first.bitwiseXOR(second)
        pending.append(partial_sum.bitwiseXOR(third))
        carries.append(
            first.bitwiseAND(second).bitwiseOR(partial_sum.bitwiseAND(third))
        )
    if len(pending) == 2:
        carries.append(pending[0].bitwiseAND(pending[1]))
    return carries

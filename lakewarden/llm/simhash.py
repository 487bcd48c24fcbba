"""SimHash fingerprints of word windows and a multi-index for Hamming search, in built-in functions only."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

NUM_BLOCKS = 4
_BLOCK_BITS = 64 // NUM_BLOCKS


def with_fingerprint(rows: DataFrame, longest: int) -> DataFrame:
    """Replace `window`, an odd number of 64-bit hashes up to `longest`, by their bitwise majority `fingerprint`.

    All 64 bit positions are counted at once: a count is a list of longs, the n-th of which holds the n-th
    binary digit for every position. Counts are added in pairs, with one more hash as the carry, until
    one count over 2^k - 1 hashes is left. Its top digit is the majority. A shorter window is filled up with
    as many votes for as against.
    """
    others = [name for name in rows.columns if name != "window"]
    half = 1 << (longest.bit_length() - 1)
    votes = [f"coalesce(get(window, {at}), {-(at % 2)}L)" for at in range(2 * half - 1)]
    counts, carries = [[vote] for vote in votes[:half]], iter(votes[half:])
    while len(counts) > 1:
        added = [
            _binary_add_sql(left, right, next(carries))
            for left, right in zip(counts[::2], counts[1::2])
        ]
        counts = [
            [f"count_{number}_{place}" for place in range(len(count))]
            for number, count in enumerate(added)
        ]
        named = [
            f"{digit} AS {name}"
            for count, names in zip(added, counts)
            for digit, name in zip(count, names)
        ]
        rows = rows.selectExpr(*others, "window", *named)
    return rows.selectExpr(*others, f"{counts[0][-1]} AS fingerprint")


def _binary_add_sql(left: list[str], right: list[str], carry: str) -> list[str]:
    """SQL for the binary digits of a sum, lowest first."""
    digits = []
    for one, other in zip(left, right):
        digits.append(f"(({one} ^ {other}) ^ {carry})")
        carry = f"(({one} & {other}) | (({one} ^ {other}) & {carry}))"
    return [*digits, carry]


def entries_per_fingerprint(radius: int) -> int:
    """How many rows of the index one fingerprint takes."""
    return NUM_BLOCKS * len(_bit_flip_masks(radius))


def hamming_join(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Each pair of a probe and an indexed row of equal `size` whose `fingerprint`s differ in at most `radius` bits.

    This is multi-index hashing (Norouzi, Punjani and Fleet, 2012). Such a pair differs in at most
    `radius // BLOCKS` bits of some block, so the index lists every block under all values that near, and no
    pair is missed. A pair comes once, from its first such block. The index is broadcast: the caller bounds it.
    """
    flips = explode(lit(_bit_flip_masks(radius))).alias("flip")
    listed = indexed.select(
        "*", posexplode(_block_keys()).alias("block", "key")
    ).select("*", flips)
    index = listed.withColumn("key", col("key").bitwiseXOR(col("flip"))).drop(
        "size", "flip"
    )
    index = index.withColumnRenamed("fingerprint", "indexed_fingerprint")

    difference = col("fingerprint").bitwiseXOR(col("indexed_fingerprint"))
    not_found_earlier = [
        (col("block") <= block)
        | (bit_count(_extract_block(difference, block)) > radius // NUM_BLOCKS)
        for block in range(NUM_BLOCKS - 1)
    ]
    near = reduce(
        lambda both, one: both & one, not_found_earlier, bit_count(difference) <= radius
    )
    met = probes.withColumn("key", explode(_block_keys())).join(broadcast(index), "key")
    return met.where(near).drop("key", "block", "indexed_fingerprint")


def _bit_flip_masks(radius: int) -> list[int]:
    """The masks that lead from a block to each value within its share of the radius."""
    choices = (
        combinations(range(_BLOCK_BITS), flipped)
        for flipped in range(radius // NUM_BLOCKS + 1)
    )
    return [sum(1 << bit for bit in bits) for choice in choices for bits in choice]


def _extract_block(bits: Column, block: int) -> Column:
    return shiftrightunsigned(bits, block * _BLOCK_BITS).bitwiseAND(
        (1 << _BLOCK_BITS) - 1
    )


def _block_keys() -> Column:
    """For each block, one number made of the window's size, the block's place and its bits."""
    table = col("size").cast("long") * NUM_BLOCKS
    keys = (
        shiftleft(table + block, _BLOCK_BITS)
        + _extract_block(col("fingerprint"), block)
        for block in range(NUM_BLOCKS)
    )
    return array(*keys)

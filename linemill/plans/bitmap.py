"""A Bloom filter on join keys that lets most unmatched rows skip the join shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**20 words cap the bitmap at about a million rows of two longs, regardless of the key count.
WORD_ADDRESS_BITS = 20


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``keys`` on column ``on``.

    Neither output is shuffled, and null keys are non-matches. Each key sets two bits of one word,
    giving a false positive rate of about 2% at 4 million keys and 20% at 20 million. Far more keys
    saturate the bitmap, which then stops filtering but never produces false negatives.
    """
    key_type = rows.select(on).union(keys.select(on)).schema[0].dataType
    key_hash = F.xxhash64(F.col(on).cast(key_type))
    word_index = F.when(
        F.isnotnull(on), F.shiftrightunsigned(key_hash, 64 - WORD_ADDRESS_BITS)
    )
    mask = _bit_mask(key_hash).bitwiseOR(_bit_mask(F.shiftright(key_hash, 6)))
    index_col, bits_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    bitmap = keys.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    joined = rows.join(F.broadcast(bitmap), word_index == F.col(index_col), "left")
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(index_col, bits_col), joined.filter(
        ~might_match
    ).drop(index_col, bits_col)


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``number``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )

"""A single-hash Bloom filter that keeps non-matching rows out of a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 20


def with_possible_match(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    flag_column: str,
    n_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Flag rows whose ``key`` may be in ``keys_df``, without shuffling ``df``. There are no false negatives.

    A key set that grows with the data cannot be broadcast, but its bitmap can: it has at most ``n_words`` rows. False
    positives increase as the bitmap fills, and must be removed by a subsequent join.
    """
    keys_df = keys_df.select(F.col(key).try_cast(df.schema[key].dataType).alias(key))
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(n_words)).alias("_word")
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bitmap = keys_df.groupBy(word_index).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "_bits"
        )
    )
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    return joined_df.withColumn(
        flag_column, F.getbit("_bits", bit_index).eqNullSafe(1)
    ).drop("_word", "_bits")


def split_by_possible_match(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches in ``keys_df`` and definite non-matches. Each scans ``df`` without shuffling it."""
    flagged_df = with_possible_match(df, keys_df, key, "_possible")
    is_possible_match = F.col("_possible")
    return flagged_df.filter(is_possible_match).drop("_possible"), flagged_df.filter(
        ~is_possible_match
    ).drop("_possible")

"""A pre-join Bloom filter that avoids shuffling wide rows that cannot match.

The filter is blocked: all bits for a key are stored in one word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Its size is capped, so extra keys only pass more false
positives to the exact join downstream. At the default size, the false positive rate is about 0.1%
with four million keys and 3% with sixteen million.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.llm.texts import to_list_array, lengths_to_offsets
from foldcast.sources.scratch import checkpoint_df

MAX_SIEVE_BYTES = 16 * 1024 * 1024

_KEYS_PER_WORD = 2
_BITS_PER_KEY = 4


def bloom_filter_condition(keys_df: DataFrame, key: str) -> Column:
    """Return a predicate matching every row whose `key` is in `keys_df`, plus a few false positives.

    It can be applied to any DataFrame with a `key` column of the same type. Null is a valid key, so
    the predicate is never null and every row satisfies either it or its negation.
    """
    hashes = checkpoint_df(keys_df.select(F.xxhash64(key).alias("hash")))
    if not (count := hashes.count()):
        return F.lit(False)
    words = np.zeros(min(count // _KEYS_PER_WORD + 1, MAX_SIEVE_BYTES // 8), np.int64)
    word_index, mask = _word_index_and_mask(F.col("hash"), len(words))
    nonzero_words = (
        hashes.groupBy(word_index.alias("place"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()

    # A scalar subquery is sent to tasks like a literal, but is not printed in every query plan.
    words_table = pa.table(
        {"words": to_list_array(lengths_to_offsets([len(words)]), words)}
    )
    words_subquery = keys_df.sparkSession.createDataFrame(words_table).scalar()
    word_index, mask = _word_index_and_mask(F.xxhash64(key), len(words))
    return mask.bitwiseAND(F.bitwise_not(F.get(words_subquery, word_index))) == 0


def _word_index_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return the word index for a hash and its bit mask within that word."""
    shifts = (
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), shift.cast("int"))
        for shift in shifts
    )
    return F.pmod(key_hash, F.lit(n_words)).cast("int"), reduce(Column.bitwiseOR, bits)

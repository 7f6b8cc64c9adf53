"""A Bloom filter of password tokens, stored as a table so it need not fit on one machine.

Each token sets a few bits within one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built with a ``bit_or`` aggregation, and a
lookup is a single equi-join on the word index.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from credlens.functions.bitsets import bit_mask
from credlens.operators.cleaning import clean_passwords

# Allocating 16 bits and setting 6 per token gives a false positive rate of about 0.4%.
_TOKENS_PER_WORD = 4
_BITS_PER_TOKEN = 6
_MIN_WORDS = 1024


def _word_index(word_count: int) -> Column:
    return pmod(xxhash64("password"), lit(word_count)).alias("word")


def _bit_mask() -> Column:
    digest = xxhash64("password", lit("mask"))
    bits = (bit_mask(shiftright(digest, 6 * index)) for index in range(_BITS_PER_TOKEN))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class TokenFilter:
    """A Bloom filter of ``word_count`` words, stored as non-zero ``words`` (``word``, ``bits``)."""

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, passwords: DataFrame) -> "TokenFilter":
        """Build a filter from a table's non-empty tokens, sized by their estimated cardinality."""
        tokens = clean_passwords(passwords)
        cardinality = tokens.agg(
            hll_sketch_estimate(hll_sketch_agg("password"))
        ).first()[0]
        word_count = max(_MIN_WORDS, cardinality // _TOKENS_PER_WORD)
        words = tokens.groupBy(_word_index(word_count)).agg(
            bit_or(_bit_mask()).alias("bits")
        )
        return cls(words, word_count)

    def check(self, tokens: DataFrame) -> DataFrame:
        """Add ``maybe_seen`` to rows of distinct ``password`` values, with no false negatives."""
        maybe_seen = bitwise_not(zeroifnull("bits")).bitwiseAND(_bit_mask()) == 0
        return (
            tokens.select("*", _word_index(self.word_count))
            .join(self.words, "word", "left")
            .select(*tokens.columns, maybe_seen.alias("maybe_seen"))
        )


def delivered_tokens(valid_files: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each non-empty token in the files' password lists."""
    return (
        valid_files.select(explode("passwords").alias("password"))
        .filter(col("password") != "")
        .groupBy("password")
        .agg(count("*").alias("occurrences"))
    )

"""Select which delivered files to import, based only on their filenames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from credlens.execution.frames import with_column_no_pushdown
from credlens.execution.ranking import with_range_bucket
from credlens.functions.bitsets import WORD_BITS, bit_mask, word_index
from credlens.functions.file_names import file_number
from credlens.settings import FIRST_FILE_NUMBER


def numbered_files(files: DataFrame) -> DataFrame:
    """Add ``file_number`` and drop rows with a malformed ``filename``."""
    numbered_df = with_column_no_pushdown(
        files, "file_number", file_number(col("filename"))
    )
    return numbered_df.filter(col("file_number").isNotNull())


def first_missing_number(numbered_df: DataFrame, start: int) -> int:
    """Return the first missing ``file_number`` at or after ``start``.

    Numbers are packed into a bitset of 64-bit words before the shuffle, and the result is the lowest
    unset bit. Each word's successor is also emitted, so it is checked even if it is all zeros.
    """
    offset = col("file_number") - start
    word_idx = word_index(offset)
    current_and_next_words = array(
        struct(word_idx.alias("word"), bit_mask(offset).alias("bits")),
        struct((word_idx + 1).alias("word"), lit(0).cast("long").alias("bits")),
    )
    bitset_df = (
        numbered_df.filter(col("file_number") >= start)
        .select(inline(current_and_next_words))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    min_word_idx, first_gap_word = bitset_df.agg(
        F.min("word"), F.min(when(col("bits") != -1, struct("word", "bits")))
    ).first()
    if min_word_idx != 0:
        return start
    lowest_unset_bit = next(
        bit for bit in range(WORD_BITS) if not first_gap_word.bits >> bit & 1
    )
    return start + WORD_BITS * first_gap_word.word + lowest_unset_bit


def plan_pending_files(
    files: DataFrame, ledger: DataFrame, start: int = FIRST_FILE_NUMBER
) -> DataFrame:
    """Assign each file a status: ``pending`` for the next import, or the reason it is skipped.

    An import processes files in ascending order from ``start``, stops at the first missing number
    and skips every filename in the ledger, including failed files.
    """
    number = col("file_number")
    last_contiguous_number = first_missing_number(numbered_files(files), start) - 1
    status = (
        when(number.isNull(), "bad_name")
        .when(number < start, "before_start")
        .when(number > last_contiguous_number, "past_gap")
        .when(col("in_ledger"), "processed")
        .otherwise("pending")
    )
    return (
        files.select("filename", file_number(col("filename")).alias("file_number"))
        .join(
            ledger.select("filename", lit(True).alias("in_ledger")), "filename", "left"
        )
        .select("filename", "file_number", status.alias("status"))
    )


def file_number_gaps(files: DataFrame, start: int = FIRST_FILE_NUMBER) -> DataFrame:
    """Find gaps in the file sequence from ``start``, with the number of files after each gap."""
    number = col("file_number")
    numbers = numbered_files(files).filter(number >= start).select(number)
    bucketed_df = with_range_bucket(numbers, "file_number")

    cross_bucket_window = Window.orderBy("slice")
    bucket_offsets = (
        bucketed_df.groupBy("slice")
        .agg(F.max(number).alias("last"), count("*").alias("files"))
        .select(
            "slice",
            lag("last", default=start - 1)
            .over(cross_bucket_window)
            .alias("before_slice"),
            F.sum("files").over(Window.orderBy(desc("slice"))).alias("from_slice_on"),
        )
    )

    bucket_window = Window.partitionBy("slice").orderBy(number)
    gap_start = coalesce(lag(number).over(bucket_window), "before_slice") + 1
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of file count.
    return (
        bucketed_df.join(broadcast(bucket_offsets), "slice")
        .select(
            gap_start.alias("gap_start"),
            (number - 1).alias("gap_end"),
            (number - gap_start).alias("missing_count"),
            (col("from_slice_on") - row_number().over(bucket_window) + 1).alias(
                "files_after"
            ),
        )
        .filter(col("missing_count") > 0)
    )

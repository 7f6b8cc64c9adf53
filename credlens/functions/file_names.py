"""Device file names: a number zero-padded to seven digits, plus ``.json``."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

_FILE_NAME_PATTERN = r"\A([0-9]{7}|[1-9][0-9]{7,18})\.json\z"


def format_file_name(number: int) -> str:
    """Return the canonical import file name for a file number."""
    return f"{number:07d}.json"


def file_number(filename: Column) -> Column:
    """Parse the file number; null if the name is malformed or the number overflows 64 bits."""
    digits = when(filename.rlike(_FILE_NAME_PATTERN), substring_index(filename, ".", 1))
    return digits.try_cast("long")

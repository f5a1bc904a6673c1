"""Integer bitmaps stored as 64-bit words, which ``bit_or`` can aggregate map-side."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def word_index(number: Column) -> Column:
    """Return the index of the 64-bit word that contains the bit for ``number``."""
    return shiftright(number, 6)


def bit_in_word(number: Column) -> Column:
    """Return the single-bit mask for ``number`` within its word."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )

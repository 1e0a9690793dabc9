"""Trimming and numeric parsing for a feed in which every field is a string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_DECIMAL = r"^-?\d++\.?\d*+\z"
_ANY_DECIMAL = r"^\p{IsWhite_Space}*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\p{IsWhite_Space}*+\z"


def strip(text: ColumnOrName) -> Column:
    """Trim surrounding Unicode whitespace. Most values start and end with visible ASCII and skip the trim."""
    text = as_column(text)
    text_bytes = text.cast("binary")
    is_trimmed = text_bytes.between(b"!", b"\x7f") & F.substring(
        text_bytes, -1, 1
    ).between(b"!", b"\x7f")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def has_text(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def is_placeholder(text: ColumnOrName, *placeholders: str) -> Column:
    """Check whether the text is null, blank or a case-insensitive match for the uppercase ``placeholders``."""
    return F.coalesce(
        F.upper(F.btrim(text, F.lit(WHITE_SPACE))).isin("", *placeholders), F.lit(True)
    )


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``12d`` and ``0x1p3``. Nearly all values take the
    first branch, a fast path that needs no trimming.
    """
    text = as_column(text)
    numeric_text = F.when(text.rlike(_PLAIN_DECIMAL), text).when(
        text.rlike(_ANY_DECIMAL), F.btrim(text, F.lit(WHITE_SPACE))
    )
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return F.nanvl(numeric_text.cast("double") % float("inf"), F.lit(None))

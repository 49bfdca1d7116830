"""Text cleaning expressions.

All cleaning runs as JVM expressions except Unicode NFC composition, which
Spark SQL has no function for; that one step is a vectorised pandas UDF and
is only evaluated on strings that contain a non-ASCII character (ASCII text
is already in NFC).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python's str.isspace() accepts (tabs, line breaks, the
# no-break and ideographic spaces, ...); all of them lie below U+3001.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
NON_ASCII = r"[^\x00-\x7F]"


def _nfc_udf():
    # Built in a closure so that executors receive the function itself and
    # need no import of this package.
    def compose(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v if v is None else unicodedata.normalize("NFC", v))
    return F.pandas_udf(compose, T.StringType())


_nfc = _nfc_udf()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is kept.  A plain
    character-set trim, cheaper than a regular expression."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def nfc(c: Column | str) -> Column:
    """Unicode NFC composition, computed only where the text is not ASCII."""
    c = _col(c)
    return F.when(c.rlike(NON_ASCII), _nfc(c)).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """Trim white space, compose to NFC, turn an empty result into NULL.

    Case and inner text are kept, so the function is idempotent.
    """
    return F.nullif(nfc(strip_space(c)), F.lit(""))


def clean_upper(c: Column | str) -> Column:
    return F.upper(clean_text(c))


def clean_lower(c: Column | str) -> Column:
    return F.lower(clean_text(c))


def norm_code(c: Column | str) -> Column:
    """Natural key normalisation for product codes: trimmed and upper-cased."""
    return F.upper(strip_space(c))


def is_blank(c: Column | str) -> Column:
    """True for strings that are empty or only white space (NULL stays NULL)."""
    return strip_space(c) == F.lit("")

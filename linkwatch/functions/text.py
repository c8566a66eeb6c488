"""Text column helpers shared by the monitor and the log jobs.

All of them are plain Spark SQL expressions, so they run inside whole-stage
codegen on the executors.  Character classes are derived from Python's
Unicode database by rule (``str.isspace`` and decimal digits), which keeps
"white space" and "digit" identical to what a Python client would see.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


# Python's str.isspace() set: Unicode White_Space plus the four ASCII
# information separators U+001C..U+001F.
WS_CLASS = "[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]"

# Unicode decimal digits (general category Nd), and the ASCII digit each
# non-ASCII one stands for, used to read numbers written in any script.
DIGIT_CLASS = "\\p{Nd}"
_DECIMAL_DIGITS = [cp for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)) == "Nd"]
_DIGIT_FROM = "".join(chr(cp) for cp in _DECIMAL_DIGITS if not "0" <= chr(cp) <= "9")
_DIGIT_TO = "".join(str(unicodedata.digit(chr(cp))) for cp in _DECIMAL_DIGITS if not "0" <= chr(cp) <= "9")

# An integer written as text: optional white space, optional sign, digits of
# any script, optional white space.
INT_TEXT_PATTERN = f"^{WS_CLASS}*[+-]?{DIGIT_CLASS}+{WS_CLASS}*$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip()``)."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True for an empty or all-white-space string, null for null."""
    return col.rlike(f"^{WS_CLASS}*$")


def int_from_text(col: Column) -> Column:
    """Integer value of a string such as ``' -12 '`` or ``'١٢'``; null when it is no integer.

    Values outside the 32-bit range are null as well.
    """
    digits = F.translate(F.regexp_replace(col, f"{WS_CLASS}+", ""), _DIGIT_FROM, _DIGIT_TO)
    return F.when(col.rlike(INT_TEXT_PATTERN), digits.try_cast("int"))


def split_single_space(col: Column) -> Column:
    """Split on U+0020 only, keeping empty pieces (Python's ``str.split(' ')``)."""
    return F.split(col, " ", -1)

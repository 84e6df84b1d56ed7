"""Label parsing and Unicode white-space trimming as SQL expressions.

A corpus label arrives as text.  It is valid when, with outer white space
removed and read as a decimal number, it equals 0 or 1 by value, so ``' 1'``,
``'0 '`` and ``'1.0'`` are valid while ``''``, ``'7'``, ``'-1'`` and
``'positive'`` are not.  ``try_cast`` keeps malformed text from failing a job
under ANSI mode; it yields null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Wide enough for any 0/1 spelling; longer numbers fail the cast and are invalid.
LABEL_DECIMAL = "decimal(38, 30)"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def strip_white_space_sql(x: str) -> str:
    """Remove Unicode white space at both ends of a string."""
    ws = WHITE_SPACE_CLASS
    return f"regexp_replace({x}, r'^{ws}+|{ws}+\\z', '')"


def parse_label_number_sql(x: str) -> str:
    """The label text as a decimal number, or null when it is not one."""
    return f"try_cast({strip_white_space_sql(x)} AS {LABEL_DECIMAL})"


def label_value_sql(x: str) -> str:
    """1.0 or 0.0 for a valid label, else null."""
    n = parse_label_number_sql(x)
    return f"CASE WHEN {n} = 0 THEN 0.0D WHEN {n} = 1 THEN 1.0D END"


def strip_white_space(col: str) -> Column:
    return F.expr(strip_white_space_sql(_q(col)))


def parse_label_number(col: str) -> Column:
    return F.expr(parse_label_number_sql(_q(col)))


def label_value(col: str) -> Column:
    """Double label 0.0 or 1.0 from label text, null when invalid."""
    return F.expr(label_value_sql(_q(col)))

"""Column expressions for text clean-up and display formatting.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space class under (?U), which covers the
# non-breaking and typographic spaces) plus the ASCII separators 0x1C-0x1F.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(col: Column | str) -> Column:
    """Trim leading and trailing white space, non-breaking space included."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WS, "")


def norm_text(col: Column | str) -> Column:
    """Trimmed and lower-cased text; null stays null."""
    return F.lower(strip_ws(col))


def norm_code(col: Column | str) -> Column:
    """A categorical code: trimmed, lower-cased, and null when nothing is left."""
    cleaned = norm_text(col)
    return F.when(cleaned != "", cleaned)


def collapse_ws(col: Column) -> Column:
    """Every run of white space becomes one ASCII space."""
    return F.regexp_replace(col, rf"(?U){_WS}+", " ")


def indian_group_digits(digits: Column) -> Column:
    """Insert commas into a string of digits in Indian style: 12,34,567."""
    return F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")


def rupees(amount: Column) -> Column:
    """'₹' + the amount rounded half up to whole rupees, Indian grouping.

    Negative amounts keep their sign after the symbol: '₹-2,43,787'.
    """
    whole = F.round(amount, 0).cast("long")
    digits = F.abs(whole).cast("string")
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNotNull(), F.concat(F.lit("₹"), sign, indian_group_digits(digits)))


def grouped_amount(amount: Column, decimals: int = 3) -> Column:
    """Indian-grouped amount with at most ``decimals`` decimals, no trailing zeros."""
    fixed = F.format_string(f"%.{decimals}f", F.round(F.abs(amount), decimals))
    int_part = F.substring_index(fixed, ".", 1)
    frac = F.regexp_replace(F.substring_index(fixed, ".", -1), "0+$", "")
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    body = F.concat(sign, indian_group_digits(int_part),
                    F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    return F.when(amount.isNotNull(), body)


def indian_count(n: Column) -> Column:
    """A whole count written with Indian digit grouping (1,23,456)."""
    digits = F.abs(n).cast("long").cast("string")
    return F.concat(F.when(n < 0, F.lit("-")).otherwise(F.lit("")), indian_group_digits(digits))

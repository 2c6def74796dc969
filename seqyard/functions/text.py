"""Text helpers as native column expressions (they stay inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# four ASCII separator controls.
_WS = r"[\s\x1c-\x1f]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space (tabs and Unicode spaces too, unlike ``trim``)."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def whole_number(c: Column | str, to: str = "int") -> Column:
    """The stripped cell as a whole number, else null ('0.5', '', 'x' give null)."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(to))


def yes(c: Column | str, ignore_case: bool = True) -> Column:
    """True when the stripped cell is 'yes' (in any case by default); null cells give false."""
    s = strip(c)
    s = F.lower(s) if ignore_case else s
    return F.coalesce(s == F.lit("yes"), F.lit(False))


def token(c: Column | str, i: int, sep: str = "_") -> Column:
    """The i-th (1-based) token of ``c`` split on ``sep``; '' when out of range."""
    return F.split_part(col(c), F.lit(sep), F.lit(i))


def base_name(c: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col(c), "/", -1)


def parent(c: Column | str) -> Column:
    """Text before the last '/'."""
    return F.regexp_replace(col(c), r"/[^/]*$", "")


def gib(bytes_col: Column, scale: int) -> Column:
    """Bytes in GiB, rounded half-to-even to ``scale`` decimals."""
    return F.bround(bytes_col.cast("double") / F.lit(float(1 << 30)), scale)

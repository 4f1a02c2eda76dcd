"""Text cleaning shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode White_Space
# plus the four ASCII separator controls (0x1C-0x1F).
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Spark's trim() only removes spaces)."""
    return F.regexp_replace(col, _STRIP, "")

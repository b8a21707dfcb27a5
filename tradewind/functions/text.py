"""Text clean-up helpers for dirty place names and free-text review fields."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Executors get the functions below with the plan and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as the reports define it: blank, tab, CR and LF.
_EDGE_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trim_ws(col: Column) -> Column:
    """Strip blanks, tabs, CR and LF from both ends."""
    return F.regexp_replace(col, _EDGE_WS, "")


def is_blank(col: Column) -> Column:
    """True for non-NULL text that is empty after trimming white space."""
    return col.isNotNull() & (F.length(trim_ws(col)) == 0)


def has_text(col: Column) -> Column:
    """True for non-NULL text with something left after trimming white space."""
    return col.isNotNull() & (F.length(trim_ws(col)) > 0)


def _strip_marks(value: str) -> str:
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Canonical decomposition with combining marks dropped (vectorised per Arrow batch).

    Place names repeat heavily, so each batch decomposes its distinct values once.
    """
    uniques = s.dropna().unique()
    mapping = {v: _strip_marks(v) for v in uniques}
    return s.map(mapping)


def canonical_city(col: Column) -> Column:
    """City text trimmed, lower-cased, accents removed and inner white space runs collapsed.

    The accent step is the only one Spark lacks a built-in for; everything
    else stays JVM-side, and NULL stays NULL.
    """
    lowered = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.regexp_replace(strip_accents(lowered), r"\s+", " ")


def canonical_state(col: Column) -> Column:
    """State code trimmed and upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))

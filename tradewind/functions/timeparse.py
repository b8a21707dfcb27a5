"""Parsing of order milestone text.

Raw order exports carry their five milestones as text. One rule turns them
into zone-free timestamps everywhere in the library: after trimming blanks the
text must read ``YYYY-MM-DD HH:MM:SS`` (a real calendar date, time 00:00:00 to
23:59:59) or ``YYYY-MM-DD`` alone (midnight). Anything else becomes NULL.
The value is the written wall-clock time, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Whole-text shape accepted by the parse rule; hour, minute and second ranges
# are checked here, calendar validity (30 February) by the constructor.
MILESTONE_SHAPE = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

# Prefix shape of the purchase-time spot check: starts like an ISO date.
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_milestone(col: Column | str) -> Column:
    """Parse milestone text into ``timestamp_ntz`` by the library's parse rule."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    has_time = F.length(t) == 19
    ts = F.try_make_timestamp_ntz(
        _part(t, 1, 4),
        _part(t, 6, 2),
        _part(t, 9, 2),
        F.when(has_time, _part(t, 12, 2)).otherwise(F.lit(0)),
        F.when(has_time, _part(t, 15, 2)).otherwise(F.lit(0)),
        F.when(has_time, _part(t, 18, 2)).otherwise(F.lit(0)),
    )
    return F.when(t.rlike(MILESTONE_SHAPE), ts)


def starts_like_iso_date(col: Column | str) -> Column:
    """True when the text begins with four digits, '-', two digits, '-', two digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(ISO_DATE_PREFIX)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact whole seconds of ``later - earlier`` for zone-free timestamps (bigint)."""
    iv = later - earlier
    return (
        F.extract(F.lit("DAY"), iv).cast("bigint") * 86400
        + F.extract(F.lit("HOUR"), iv).cast("bigint") * 3600
        + F.extract(F.lit("MINUTE"), iv).cast("bigint") * 60
        + F.extract(F.lit("SECOND"), iv).cast("bigint")
    )


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days of ``later - earlier``, truncated toward zero (36 h early is -1)."""
    return F.extract(F.lit("DAY"), later - earlier).cast("bigint")


def parse_milestone_sql(col: str) -> str:
    """DuckDB spelling of :func:`parse_milestone`, for reference SQL."""
    shape = MILESTONE_SHAPE.removeprefix("^").removesuffix(r"\z")
    return f"CASE WHEN regexp_full_match(trim({col}), '{shape}') THEN TRY_CAST(trim({col}) AS TIMESTAMP) END"

"""Timestamp parsing that keeps wall-clock values and turns unreadable texts into NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALE_TIME_FORMATS = ["MM/dd/yyyy 'at' hh:mm:ss a", "yyyy-MM-dd"]
RUN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def try_timestamp_ntz(col: Column, fmt: str) -> Column:
    """Parse with ``fmt`` into ``timestamp_ntz``; NULL when the text does not parse.

    ``try_to_timestamp`` guards the strict wall-clock parse, so no session zone is involved.
    """
    f = F.lit(fmt)
    return F.when(F.try_to_timestamp(col, f).isNotNull(), F.to_timestamp_ntz(col, f))


def parse_first(col: Column, formats: list[str]) -> Column:
    """The first format that parses wins."""
    return F.coalesce(*[try_timestamp_ntz(col, f) for f in formats])


def parse_sale_time(col: Column) -> Column:
    """Scraped sale time text to timestamp: trims spaces; placeholders give NULL."""
    return parse_first(F.trim(col), SALE_TIME_FORMATS)


def epoch_to_ntz(seconds: Column) -> Column:
    """Seconds since the epoch (fractions kept to microseconds) as a wall-clock UTC timestamp."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=seconds.cast("decimal(38,6)"))


def epoch_millis_to_ntz(millis: Column) -> Column:
    return epoch_to_ntz(millis.cast("decimal(38,6)") / F.lit(1000))


def seconds_between(end: Column, start: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def ntz_lit(value) -> Column:
    """A wall-clock ``timestamp_ntz`` literal for a Python datetime (no session zone involved)."""
    return F.expr(f"timestamp_ntz'{value.isoformat(sep=' ')}'")


def typed_lit(value) -> Column:
    """A literal for a mark: wall-clock timestamps for datetimes, plain literals otherwise."""
    import datetime as _dt
    return ntz_lit(value) if isinstance(value, _dt.datetime) else F.lit(value)

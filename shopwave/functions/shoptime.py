"""Time helpers that do not depend on the session time zone.

Event times are epoch instants. The shop's wall clock (used for calendar days and for
datetime text) is a fixed offset from UTC, UTC+8 by default. All conversions use epoch
arithmetic, zone-free ``TIMESTAMP_NTZ`` values or an explicit offset in the parsed text,
so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_OFFSET_HOURS = 8
MS_PER_DAY = 86_400_000
WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shop_day_of_ms(ms, offset_hours: int = SHOP_OFFSET_HOURS) -> Column:
    """Calendar date (DATE) in the shop's zone of an epoch-millisecond value."""
    shifted = _c(ms) + F.lit(offset_hours * 3_600_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MS_PER_DAY)).cast("int"))


def ms_to_wall_text(ms, offset_hours: int = 0) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text at a fixed offset.

    ``offset_hours=0`` renders the value read as UTC, which is what a feed whose epochs
    already hold the shop wall clock needs.
    """
    micros = (_c(ms).cast("long") + F.lit(offset_hours * 3_600_000)) * F.lit(1000)
    ntz = F.timestamp_add("MICROSECOND", micros, F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    return F.date_format(ntz, WALL_FORMAT)


def wall_text_to_ts(text, offset_hours: int = SHOP_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text at a fixed offset to a TIMESTAMP instant;
    null when the text does not parse."""
    sign = "+" if offset_hours >= 0 else "-"
    suffix = f" {sign}{abs(offset_hours):02d}:00"
    return F.try_to_timestamp(F.concat(_c(text), F.lit(suffix)), F.lit(WALL_FORMAT + " XXX"))

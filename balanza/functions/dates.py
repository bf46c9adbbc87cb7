"""Date and time parsing as native Column expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Guayaquil"

_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
_ISO_NO_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?$"
_ISO_COMPLETE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
_LOCAL_ISO = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_LOCAL_DMY = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def parse_sheet_date(c: Column | str) -> Column:
    """A workbook date cell written as ISO ``yyyy-MM-dd`` or ``dd/MM/yyyy``; null otherwise."""
    t = F.trim(_col(c))
    # Only one layout has slashes; a failed attempt at the other is slow.
    return F.when(t.contains("/"), F.try_to_date(t, "dd/MM/yyyy")).otherwise(F.try_to_date(t, "yyyy-MM-dd"))


def _full_iso(t: Column) -> Column:
    """An ISO-8601 date-time with the parts that a cast wants: seconds, a dot and offset minutes."""
    full = F.regexp_replace(t, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    full = F.regexp_replace(F.replace(full, F.lit(","), F.lit(".")), r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")
    return F.when(t.rlike(_ISO_COMPLETE), t).otherwise(full)  # most texts have all parts, and a test costs less


def iso_instant(c: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """An ISO-8601 date-time (``T`` or space separator) as an instant; a text without an offset is
    read in ``zone``. Other layouts give null."""
    t = _col(c)
    return (F.when(t.rlike(_ISO_WITH_OFFSET), _full_iso(t).try_cast("timestamp"))
            .when(t.rlike(_ISO_NO_OFFSET), F.concat(_full_iso(t), F.lit(" " + zone)).try_cast("timestamp")))


def local_instant(c: Column | str, fmt: str, zone: str = LOCAL_ZONE) -> Column:
    """A zone-less local date-time in ``fmt`` read in ``zone`` as an instant; null if it does not fit."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" " + zone)), F.lit(fmt + " VV"))


def parse_event_time(c: Column | str, zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """Event time written as ISO-8601 with an offset, or as local ``yyyy-MM-dd HH:mm:ss`` or
    ``dd/MM/yyyy HH:mm:ss`` in ``zone``. Returns (instant, rule name) where the rule is ``iso``,
    ``local_iso``, ``local_dmy`` or null."""
    t = F.trim(_col(c))
    iso = F.when(t.rlike(_ISO_WITH_OFFSET), _full_iso(t).try_cast("timestamp"))
    local_iso = F.when(t.rlike(_LOCAL_ISO), local_instant(t, "yyyy-MM-dd HH:mm:ss", zone))
    local_dmy = F.when(t.rlike(_LOCAL_DMY), local_instant(t, "dd/MM/yyyy HH:mm:ss", zone))
    instant = F.coalesce(iso, local_iso, local_dmy)
    rule = (F.when(iso.isNotNull(), F.lit("iso"))
            .when(local_iso.isNotNull(), F.lit("local_iso"))
            .when(local_dmy.isNotNull(), F.lit("local_dmy")))
    return instant, rule


def utc_midnight_in(date_col: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The instant of 00:00 of a calendar date in ``zone``."""
    return F.try_to_timestamp(
        F.concat(F.date_format(_col(date_col), "yyyy-MM-dd"), F.lit(" 00:00:00 " + zone)),
        F.lit("yyyy-MM-dd HH:mm:ss VV"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (instants), rounded half-up."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.round(micros / F.lit(1000.0)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end``; works for zoned and zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)

"""Event-time expressions for the export's text timestamps.

The export writes event time as ``MM/dd/yyyy hh:mm:ss AM``.  The jobs split it
into space-separated tokens and turn the 12-hour clock into an hour of day by
a fixed rule; the strict parsers below accept only well-formed values and give
NULL for everything else (ISO text, date-only text, impossible dates).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import token

_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_STAMP_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(time: Column | str) -> Column:
    """The integer before the first ``:`` of a clock text; NULL when not an integer."""
    return token(_col(time), ":", 0).try_cast("int")


def hour_24(time: Column | str, marker: Column | str) -> Column:
    """Hour of day from a 12-hour clock text and its AM/PM marker.

    Exactly ``AM`` is morning; any other marker (``PM``, ``pm``, NULL) is
    afternoon.  12 AM is 0, 12 PM is 12, other afternoon hours gain 12.  The
    hour is not range-checked, so ``13:00:00 PM`` gives 25.
    """
    h = clock_hour(time)
    morning = _col(marker) == F.lit("AM")
    return F.when(h == 12, F.lit(0)).otherwise(h) + F.when(morning, F.lit(0)).otherwise(F.lit(12))


def date_part(stamp: Column | str) -> Column:
    """First space-separated token of an event-time text (the date)."""
    return token(_col(stamp), " ", 0)


def time_part(stamp: Column | str) -> Column:
    """Second space-separated token (the clock time)."""
    return token(_col(stamp), " ", 1)


def marker_part(stamp: Column | str) -> Column:
    """Third space-separated token (the AM/PM marker)."""
    return token(_col(stamp), " ", 2)


def strict_date(text: Column | str) -> Column:
    """The date of a text that is exactly ``MM/dd/yyyy`` and names a real day, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_date(t, "MM/dd/yyyy"))


def strict_stamp_seconds(text: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 (wall clock, no time zone) of a well-formed stamp.

    Accepts exactly ``MM/dd/yyyy hh:mm:ss AM`` or ``PM`` with an hour from 01
    to 12 and a real calendar date; anything else gives NULL.  Working on the
    wall clock keeps differences free of daylight-saving jumps.
    """
    t = _col(text)
    day = F.try_to_date(F.substring(t, 1, 10), "MM/dd/yyyy")
    hh = F.substring(t, 12, 2).try_cast("int")
    mm = F.substring(t, 15, 2).try_cast("int")
    ss = F.substring(t, 18, 2).try_cast("int")
    hour = F.when(hh == 12, F.lit(0)).otherwise(hh) + F.when(
        F.substring(t, 21, 2) == "PM", F.lit(12)
    ).otherwise(F.lit(0))
    seconds = F.unix_date(day).cast("long") * 86400 + hour * 3600 + mm * 60 + ss
    return F.when(t.rlike(_STAMP_SHAPE) & day.isNotNull(), seconds)

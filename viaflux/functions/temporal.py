"""Date and time expressions.

Stored dates and times are text (``yyyy-MM-dd`` and ``HH:mm:ss``), and every
difference is naive wall-clock time, so nothing here depends on the session
time zone. All functions return Spark ``Column`` expressions that stay inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Text stored for a missing tag entry date.
ZERO_DATE = "0000-00-00"

# Shapes accepted when a stored date and time are parsed back into a stamp:
# four-digit year, then one or two digits for every other field, integer seconds.
_DATE_SHAPE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_TIME_SHAPE = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# A stored minute key that the series accept: zero-padded HH:mm.
_HHMM_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_text(col) -> Column:
    """A DATE as ``yyyy-MM-dd``; NULL stays NULL."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def entry_date_text(col) -> Column:
    """A tag entry DATE as ``yyyy-MM-dd``, with a missing date as ``0000-00-00``."""
    return F.coalesce(date_text(col), F.lit(ZERO_DATE))


def _two_digits(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def clock_text(seconds) -> Column:
    """Seconds of the day as zero-padded ``HH:mm:ss``.

    Whole days are dropped and negative counts wrap, so 90000 gives
    ``01:00:00`` and -1 gives ``23:59:59``. NULL stays NULL.
    """
    s = F.pmod(_c(seconds), F.lit(SECONDS_PER_DAY))
    return F.concat(
        _two_digits(F.floor(s / 3600)),
        F.lit(":"),
        _two_digits(F.floor(F.pmod(s, F.lit(3600)) / 60)),
        F.lit(":"),
        _two_digits(F.pmod(s, F.lit(60))),
    )


def minute_key(time_text) -> Column:
    """The minute bucket of a stored time: its first five characters."""
    return F.substring(_c(time_text), 1, 5)


def wallclock_stamp(date_txt, time_txt) -> Column:
    """Parse stored date and time text into a TIMESTAMP_NTZ, or NULL.

    Accepts a four-digit year and one- or two-digit month, day, hour, minute
    and second (``2018-1-1 0:50:0`` parses); rejects missing or fractional
    seconds, impossible dates such as ``2018-02-30``, ``0000-00-00`` and any
    field out of range.
    """
    d, t = _c(date_txt), _c(time_txt)
    dp, tp = F.split(d, "-"), F.split(t, ":")

    def part(parts, i):
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    year, month, day = part(dp, 1), part(dp, 2), part(dp, 3)
    hour, minute, second = part(tp, 1), part(tp, 2), part(tp, 3)
    shaped = (
        d.rlike(_DATE_SHAPE)
        & t.rlike(_TIME_SHAPE)
        & (year >= 1)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    return F.when(
        shaped,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def padded_date(text) -> Column:
    """A real date with its month and day in two digits (``2026-3-5``); other text as it is."""
    day = wallclock_stamp(text, F.lit("0:0:0")).cast("date")
    return F.coalesce(date_text(day), _c(text))


def padded_time(text) -> Column:
    """A real time of day with all parts in two digits (``7:4:9``); other text as it is."""
    stamp = wallclock_stamp(F.lit("2000-01-01"), text)
    return F.coalesce(clock_text(F.hour(stamp) * 3600 + F.minute(stamp) * 60 + F.second(stamp)), _c(text))


def travel_seconds(
    exit_date, exit_time, entry_date, entry_time, entry_ok, tag_payment
) -> Column:
    """Travel time in whole seconds from the tag's entry stamp to the exit.

    Needs a valid tag (payment other than 0; a NULL payment passes) and a
    valid entry (flag exactly 0; a NULL flag fails), and both stamps must
    parse. Otherwise 0. The difference is naive wall-clock time: it may span
    midnight or a clock change and stays negative when entry follows exit.
    """
    valid = ~_c(tag_payment).eqNullSafe(0) & _c(entry_ok).eqNullSafe(0)
    exit_ts = wallclock_stamp(exit_date, exit_time)
    entry_ts = wallclock_stamp(entry_date, entry_time)
    diff = F.timestamp_diff("SECOND", entry_ts, exit_ts)
    return F.when(valid, F.coalesce(diff, F.lit(0))).otherwise(F.lit(0)).cast("long")


def travel_seconds_typed(
    exit_date, exit_seconds, entry_date, entry_seconds, entry_ok, tag_payment
) -> Column:
    """``travel_seconds`` computed straight from typed source columns.

    The stored texts of a DATE and of seconds of the day always parse, so for
    rows read from the source the stamps are usable exactly when the date
    and the seconds are present (and the year has four digits). The
    difference is then whole days times 86,400 plus the difference of the
    seconds of the day, which is the naive wall-clock difference of the two
    stamps without formatting and parsing text.
    """
    valid = ~_c(tag_payment).eqNullSafe(0) & _c(entry_ok).eqNullSafe(0)
    d_out, d_in = _c(exit_date), _c(entry_date)
    usable = (
        d_out.isNotNull()
        & d_in.isNotNull()
        & _c(exit_seconds).isNotNull()
        & _c(entry_seconds).isNotNull()
        & F.year(d_out).between(1, 9999)
        & F.year(d_in).between(1, 9999)
    )
    diff = (
        F.datediff(d_out, d_in).cast("long") * SECONDS_PER_DAY
        + F.pmod(_c(exit_seconds), F.lit(SECONDS_PER_DAY))
        - F.pmod(_c(entry_seconds), F.lit(SECONDS_PER_DAY))
    )
    return F.when(valid & usable, diff).otherwise(F.lit(0)).cast("long")


def is_iso_date(text) -> Column:
    """True when text is a real calendar date written exactly ``yyyy-MM-dd``."""
    t = _c(text)
    return (
        F.coalesce(t.rlike(_ISO_DATE_SHAPE), F.lit(False))
        & (F.substring(t, 1, 4) != "0000")
        & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    )


def is_hhmm(text) -> Column:
    """True when text is a minute written exactly ``HH:mm`` with a valid hour and minute."""
    return F.coalesce(_c(text).rlike(_HHMM_SHAPE), F.lit(False))


def hhmm_minute(text) -> Column:
    """Minute of the day of an ``HH:mm`` text (hour x 60 + minute)."""
    t = _c(text)
    return (F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int")).cast("int")


def minute_hhmm(minute) -> Column:
    """Minute of the day back to zero-padded ``HH:mm``."""
    m = _c(minute)
    return F.concat(_two_digits(F.floor(m / 60)), F.lit(":"), _two_digits(F.pmod(m, F.lit(60))))

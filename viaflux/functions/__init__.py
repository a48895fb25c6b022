"""Column expressions shared by the operators."""

from viaflux.functions.temporal import (
    ZERO_DATE,
    clock_text,
    date_text,
    entry_date_text,
    hhmm_minute,
    is_hhmm,
    is_iso_date,
    minute_hhmm,
    minute_key,
    travel_seconds,
    travel_seconds_typed,
    wallclock_stamp,
)

__all__ = [
    "ZERO_DATE",
    "clock_text",
    "date_text",
    "entry_date_text",
    "hhmm_minute",
    "is_hhmm",
    "is_iso_date",
    "minute_hhmm",
    "minute_key",
    "travel_seconds",
    "travel_seconds_typed",
    "wallclock_stamp",
]

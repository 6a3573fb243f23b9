"""Time arithmetic on epoch seconds, so that results do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from bargain_radar.rules import SlidingWindow

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and `ts`."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by an exact duration. Spark's own interval arithmetic uses local time."""
    return F.timestamp_micros(F.unix_micros(ts) + offset // timedelta(microseconds=1))


def truncate_to_hour(ts: Column | str) -> Column:
    return F.timestamp_seconds(to_period_index(ts, HOUR) * HOUR)


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(to_period_index(ts, DAY).cast("int"))


def to_pane_index(ts: Column | str, window: SlidingWindow) -> Column:
    """Return the index of the pane containing `ts`, counted from the epoch."""
    return to_period_index(ts, window.slide_seconds)


def get_pane_start(pane_index: Column, window: SlidingWindow) -> Column:
    return F.timestamp_seconds(pane_index * window.slide_seconds)


def get_oldest_window_start(ts: Column | str, window: SlidingWindow) -> Column:
    """Return the start of the earliest window containing `ts`, which ends with the pane of `ts`."""
    return get_pane_start(to_pane_index(ts, window) - (window.panes - 1), window)


def assign_sliding_windows(ts: Column | str, window: SlidingWindow) -> Column:
    """Return a `window` struct of start and end, producing one row per window containing `ts`."""
    return F.window(ts, format_duration(window.size), format_duration(window.slide))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // timedelta(seconds=1)} seconds"


def format_utc(ts: Column | str) -> Column:
    """Format `ts` in UTC as dd/MM/yy HH:mm:ss."""
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(utc_day(ts), "dd/MM/yy"),
        F.pmod(to_period_index(ts, HOUR), F.lit(24)),
        F.pmod(to_period_index(ts, MINUTE), F.lit(60)),
        F.pmod(F.unix_seconds(ts), F.lit(60)),
    )

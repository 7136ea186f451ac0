"""UTC time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour, as a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_millis_text(text: Column) -> Column:
    """Epoch milliseconds from a string of decimal digits; null for anything else."""
    # \z is the very end: Java's $ would also accept a digit string followed by a line break.
    digits = F.when(F.regexp_like(text, F.lit(r"^[0-9]+\z")), text)
    return digits.try_cast("long")


def seconds_between(later: Column, earlier_millis: Column) -> Column:
    """(``later`` minus an epoch-milliseconds instant) in seconds, as a double."""
    micros = F.try_subtract(F.unix_micros(later), F.try_multiply(earlier_millis, F.lit(1000)))
    return micros / F.lit(1_000_000.0)


def utc_instant(text: str) -> Column:
    """A timestamp literal from ISO-8601 text that carries its own offset, such as '2026-03-15T00:00:00Z'."""
    return F.lit(text).cast("timestamp")

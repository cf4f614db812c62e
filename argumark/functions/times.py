"""Time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MINUTE_MICROS = 60 * 10**6
HOUR_MICROS = 60 * MINUTE_MICROS


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC period of ``period_micros`` microseconds."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(period_micros)))


def utc_hour(timestamp: Column | str) -> Column:
    return period_start(timestamp, HOUR_MICROS)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))

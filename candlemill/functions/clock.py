"""Arithmetic on exchange wall-clock times.

Functions such as ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
return wrong results around its DST transitions. These helpers use ``timestamp_ntz`` throughout.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, hour, lit, make_dt_interval, pmod

EPOCH = date(1970, 1, 1)


def date_literal(day: date) -> Column:
    """Return a date literal that does not depend on the time zone of any process."""
    return lit(day.isoformat()).cast("date")


def midnight_literal(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal."""
    return date_literal(day).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to ``timestamp_ntz``, rounding down to the microsecond."""
    micros = call_function("div", nanos - pmod(nanos, lit(1000)), lit(1000))
    return midnight_literal(EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros

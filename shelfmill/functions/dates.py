"""Date functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

SECONDS_PER_DAY = 86_400


def epoch_day(instant: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(epoch_day(instant))

"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_month(instant: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC calendar month."""
    epoch_day = floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_day), "month")

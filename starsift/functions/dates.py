"""Convert epoch seconds to UTC calendar periods using day arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, when

from starsift.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799


def utc_day(epoch_seconds: ColumnOrName) -> Column:
    """Return the UTC date, or null outside the years 1970 to 9999."""
    epoch_seconds = as_column(epoch_seconds)
    utc_date = date_from_unix_date(
        floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    )
    return when(epoch_seconds.between(0, MAX_EPOCH_SECONDS), utc_date)


def month_start(epoch_seconds: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(epoch_seconds), "month")


def week_start(epoch_seconds: ColumnOrName) -> Column:
    """Return the Monday of the UTC week."""
    return trunc(utc_day(epoch_seconds), "week")

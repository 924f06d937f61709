"""UTC date and timestamp expressions that are independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASON_START_MONTH = 7
_SECONDS_PER_DAY = 86_400
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Returns the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def utc_week_start(timestamp: Column | str) -> Column:
    """Returns the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def season(timestamp: Column | str) -> Column:
    """Returns the start year of the season containing the timestamp."""
    return season_of_date(utc_date(timestamp))


def season_of_date(date: Column | str) -> Column:
    return F.year(F.add_months(date, 1 - SEASON_START_MONTH))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Text like ``2024-03-05T06:07:08.120000Z``, without the fraction when it is zero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_str = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    suffix = F.when(micros == 0, "Z").otherwise(F.format_string(".%06dZ", micros))
    return F.concat(F.translate(datetime_str, " ", "T"), suffix)


def parse_iso_timestamp(text: Column) -> Column:
    """Parses `format_iso_timestamp` output; returns null for other formats or invalid times."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))

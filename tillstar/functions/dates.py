"""Strict date parsing and calendar arithmetic on timestamps without a time zone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.specs import TIMESTAMP_NTZ


@dataclass(frozen=True)
class DateFormat:
    """A timestamp format, defined by a full-match regex and a template that rewrites its groups to ISO format.

    Spark's datetime patterns accept extra digits and depend on the session time zone and parser policy.
    Casting an ISO string avoids these problems, and an invalid date never rolls over.
    """

    name: str
    pattern: str
    iso_template: str

    def parse(self, text: Column | str) -> Column:
        # Non-matching input hits the second alternative, which leaves all groups empty and fails the cast.
        full_match_pattern = rf"\A{self.pattern}\z|(?s:.+)"
        return F.regexp_replace(text, full_match_pattern, self.iso_template).try_cast(
            TIMESTAMP_NTZ
        )


DateFormats = Sequence[DateFormat]

STANDARD = DateFormat(
    "standard", r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)", "$3-$1-$2 $4"
)
STANDARD_ONLY = (STANDARD,)

# All formats seen in source files. They are mutually exclusive and drop seconds to match the standard format.
DELIVERY_FORMATS = (
    STANDARD,
    DateFormat(
        "seconds", r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d):[0-5]\d", "$3-$1-$2 $4"
    ),
    DateFormat("short_year", r"(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d)", "20$3-$1-$2 $4"),
    DateFormat(
        "year_first", r"(\d{4})-(\d\d)-(\d\d) (\d\d:\d\d):[0-5]\d", "$1-$2-$3 $4"
    ),
)

# Write pattern and matching parser for timestamps in staged CSV files, e.g. 2023-03-04T09:15:00.000Z.
STAGED_OUTPUT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
STAGED = DateFormat(
    "staged", r"(\d{4})-(\d\d)-(\d\d)T(\d\d:\d\d:\d\d\.\d{3})Z", "$1-$2-$3 $4"
)


def minutes(count: int) -> Column:
    return F.make_dt_interval(mins=F.lit(count))


def hours(count: int) -> Column:
    return minutes(count * 60)


def start_of_hour(time: str) -> Column:
    """Truncate to the hour. Unlike `date_trunc`, this is independent of the session time zone."""
    return day_of(time).cast(TIMESTAMP_NTZ) + F.make_dt_interval(hours=F.hour(time))


def day_of(time: str) -> Column:
    return F.col(time).cast("date")


def week_of(time: str) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(day_of(time), "week")


def month_of(time: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of minutes from `start` to `end`, rounded toward negative infinity."""
    seconds = (end - start).cast("decimal(20, 6)")
    return F.floor(seconds / 60).cast("bigint")


def time_bucket(time: str, bucket_minutes: int) -> Column:
    """Return the index of the `bucket_minutes`-wide bucket containing `time`, counted from the Unix epoch."""
    epoch = F.lit("1970-01-01").cast(TIMESTAMP_NTZ)
    return F.floor(minutes_between(epoch, F.col(time)) / bucket_minutes)

"""Expressions over the ``yyMMddHH`` serving-hour integer of ad impressions.

All of them stay JVM-side and never raise on malformed values: Spark runs in
ANSI mode, where a plain cast of an empty or partial string fails the job, so
every conversion uses the ``try_`` forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid serving hour: eight digits yyMMddHH, MM 01-12, dd 01-31, HH 00-23.
VALID_HOUR_PATTERN = r"^[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])([01][0-9]|2[0-3])$"


def _text(hour: Column | str) -> Column:
    col = F.col(hour) if isinstance(hour, str) else hour
    return col.cast("string")


def hour_of_day(hour: Column | str = "hour") -> Column:
    """Characters 7-8 of the hour's decimal text as an int.

    Null when the hour is null or shorter than 7 characters; a 7-character
    value yields its single seventh digit.
    """
    return F.substring(_text(hour), 7, 2).try_cast("int")


def is_valid_hour(hour: Column | str = "hour") -> Column:
    """True for a non-null, well-formed ``yyMMddHH`` value, else false."""
    return F.coalesce(_text(hour).rlike(VALID_HOUR_PATTERN), F.lit(False))


def serving_day(hour: Column | str = "hour") -> Column:
    """The calendar day ``20yy-MM-dd`` of a valid hour, else null."""
    text = _text(hour)
    day = F.try_to_timestamp(F.concat(F.lit("20"), F.substring(text, 1, 6)),
                             F.lit("yyyyMMdd")).cast("date")
    return F.when(is_valid_hour(hour), day)

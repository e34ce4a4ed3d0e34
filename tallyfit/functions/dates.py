"""Strict date parsing that avoids timestamp conversion, so the session time zone cannot shift a date."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring, unix_date, when

from tallyfit.functions.text import is_full_match

ISO_FORMAT = "yyyy-MM-dd"
MONTH_FIRST_FORMAT = "MM/dd/yyyy"
DAY_FIRST_FORMAT = "dd-MM-yyyy"

SECONDS_PER_DAY = 86_400

_DATE_PARTS = ("yyyy", "MM", "dd")


def parse_date(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Parse a string as a date, using a format made of ``yyyy``, ``MM``, ``dd`` and separators.

    The entire string must match, use zero-padded ASCII digits, and be a valid date in year 1 or later. Any other
    input returns null.
    """
    if any(
        part not in date_format or date_format.count(part[0]) != len(part)
        for part in _DATE_PARTS
    ):
        raise ValueError(
            f"date layout {date_format!r} must hold yyyy, MM and dd once each"
        )
    year, month, day = (
        substring(text, date_format.index(part) + 1, len(part)) for part in _DATE_PARTS
    )
    is_well_formed = is_full_match(
        text, re.sub("[yMd]", "[0-9]", re.escape(date_format))
    ) & (year != "0000")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def epoch_seconds(date: Column) -> Column:
    """Convert a date to Unix epoch seconds at midnight UTC."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY

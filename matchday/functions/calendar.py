"""Dates of matches and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.config import SEASON_START_MONTH

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def season_of(match_date: Column) -> Column:
    """The season a match date belongs to; seasons start in July."""
    year = F.year(match_date)
    return F.when(F.month(match_date) >= SEASON_START_MONTH, year).otherwise(year - 1).cast("int")


def strict_date(text: Column) -> Column:
    """The date named by ``yyyy-MM-dd`` text, or null if it is no real date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def kickoff_date_text(fixture_date: Column) -> Column:
    """Text before the first ``T`` of an ISO timestamp, with no zone shift."""
    return F.substring_index(fixture_date, "T", 1)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

"""Lenient date parsing for the feed's date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PREFIX = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"


def parse_feed_date(text: Column) -> Column:
    """A date when the first ten characters form a valid ``YYYY-MM-DD`` and
    nothing or a ``T...`` time part follows; null otherwise (``n/a``, empty,
    ``MM/DD/YYYY``, impossible days)."""
    return F.when(
        text.rlike(_ISO_PREFIX),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )

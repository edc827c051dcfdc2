"""Post creation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation times are written as "EEE MMM dd HH:mm:ss Z yyyy"; Spark parses no weekday
# names, so the weekday is checked for shape and cut off.
CREATED_FORMAT = "MMM dd HH:mm:ss Z yyyy"
WEEKDAY_PREFIX = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} "


def created_time(created_at: Column) -> Column:
    """The instant a post was created; null when the text does not parse."""
    ok = created_at.rlike(WEEKDAY_PREFIX)
    return F.when(ok, F.try_to_timestamp(F.substr(created_at, F.lit(5)), F.lit(CREATED_FORMAT)))

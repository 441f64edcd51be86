"""Default cutoff dates that jobs use to split the stored traffic into periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.clock import timestamp_ntz_literal

# Models are trained on the two weeks before this date; traffic from this date on counts as new.
NEW_TRAFFIC_START_DATE = "2025-03-17"

# When replaying training data refreshes, the first refresh includes only flows before this date.
FIRST_REFRESH_START_DATE = "2025-03-10"

# When replaying successive exports, events from this date on arrive after the first export.
SECOND_EXPORT_START_DATE = "2025-03-26"


def is_before(column: str, cutoff_date: str) -> Column:
    """Return whether the timestamp is before ``cutoff_date``; false for null timestamps."""
    return F.col(column).isNotNull() & (
        F.col(column) < timestamp_ntz_literal(cutoff_date)
    )

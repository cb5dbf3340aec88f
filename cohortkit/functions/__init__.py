"""Column expressions used by the operators."""

from cohortkit.functions.text import contains_all, contains_any, fold_case
from cohortkit.functions.timeops import (
    add_days,
    calendar_date,
    epoch_day,
    epoch_hour,
    epoch_micros,
    epoch_minute,
    hour_boundaries,
    minute_boundaries,
    time_bucket,
)

__all__ = [
    "add_days", "calendar_date", "contains_all", "contains_any", "epoch_day", "epoch_hour",
    "epoch_micros", "epoch_minute", "fold_case", "hour_boundaries", "minute_boundaries", "time_bucket",
]

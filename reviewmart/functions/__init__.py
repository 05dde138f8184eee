"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from reviewmart.functions.columns import (
    MILLIS_PER_DAY,
    WHITESPACE_RUN,
    epoch_millis_to_day,
    epoch_millis_to_timestamp,
    hour_start,
    instant_millis,
    is_rated,
    rating_sentiment,
    split_words,
    timestamp_to_day,
)

__all__ = [
    "MILLIS_PER_DAY",
    "WHITESPACE_RUN",
    "epoch_millis_to_day",
    "epoch_millis_to_timestamp",
    "hour_start",
    "instant_millis",
    "is_rated",
    "rating_sentiment",
    "split_words",
    "timestamp_to_day",
]

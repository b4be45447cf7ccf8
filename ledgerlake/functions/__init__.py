"""Column expressions (scalar functions) used across the jobs."""

from ledgerlake.functions.columns import (
    blank_to_null,
    first_non_blank,
    join_values,
    localized,
    participant_id,
    strip_ws,
    to_local_time,
    utc_date,
    whole_days_between,
)

__all__ = [
    "blank_to_null",
    "first_non_blank",
    "join_values",
    "localized",
    "participant_id",
    "strip_ws",
    "to_local_time",
    "utc_date",
    "whole_days_between",
]

"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from farelake.functions.keys import hash_bucket, trip_key
from farelake.functions.money import revenue
from farelake.functions.text import normalised_code
from farelake.functions.times import (
    instant,
    is_malformed,
    local_wallclock,
    utc_date,
    utc_hour_start,
    wallclock,
    whole_seconds_between,
)

__all__ = [
    "hash_bucket",
    "instant",
    "is_malformed",
    "local_wallclock",
    "normalised_code",
    "revenue",
    "trip_key",
    "utc_date",
    "utc_hour_start",
    "wallclock",
    "whole_seconds_between",
]

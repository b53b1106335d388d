"""The hashed trip key and hash buckets derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_key(license_num: Column, pickup_local: Column, zone: Column) -> Column:
    """Lowercase hex SHA-256 of 'licence|pickup|zone', null parts skipped.

    pickup_local is the zoneless pickup time; its text form is
    'yyyy-MM-dd HH:mm:ss' plus the fraction without trailing zeros.
    """
    text = F.concat_ws(
        "|",
        license_num.cast("string"),
        pickup_local.cast("string"),
        zone.cast("string"),
    )
    return F.sha2(text, 256)


def hash_bucket(key: Column) -> Column:
    """The first 8 hex digits of a hex key, read as an unsigned integer, over 2^32."""
    return F.conv(F.substring(key, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)

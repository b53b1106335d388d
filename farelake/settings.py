"""Settings shared by the refinement and aggregation jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

# The six money parts of a trip's revenue, in the order they are added.
MONEY_COLUMNS: tuple[str, ...] = (
    "base_passenger_fare",
    "tolls",
    "tips",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
)

# Parts of the trip key, in the order they are joined.
KEY_COLUMNS: tuple[str, ...] = ("hvfhs_license_num", "pickup_ts", "PULocationID")


@dataclass(frozen=True)
class TripSettings:
    """How trip text is read and which trips count as valid.

    time_zone: zone of the wall-clock trip times; fixed for a table's lifetime.
    min_duration_s: a valid trip lasts strictly longer than this.
    min_miles: when set, a valid trip is strictly longer than this distance.
    strict_times: raise on malformed time text instead of treating it as null.
    money_columns: the parts summed into a trip's revenue.
    """

    time_zone: str = "UTC"
    min_duration_s: int = 0
    min_miles: float | None = None
    strict_times: bool = False
    money_columns: tuple[str, ...] = field(default=MONEY_COLUMNS)


DEFAULT_SETTINGS = TripSettings()

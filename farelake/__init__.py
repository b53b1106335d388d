"""farelake: a Spark-native lakehouse for for-hire trip records.

Raw trip reports land as Parquet files. The library refines them in three
layers (bronze with provenance, silver with parsed times, quality rules and a
hashed trip key, gold with daily KPIs) and keeps those tables current with
backfills, upserts, deduplication, late-data merges, soft deletes, snapshots
and streaming ingestion. Every job is a composition of DataFrame operations,
so Catalyst plans it and it runs on any Spark cluster.
"""

from farelake.settings import TripSettings

__all__ = ["TripSettings"]

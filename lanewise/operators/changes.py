"""Change data capture (CDC) operators for feeds in which each update is a full row.

Updates are ordered by ``updated_at``, then ``update_id``, regardless of arrival order. The latest
one overwrites every column, even with nulls, and any update takes precedence over the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from lanewise.functions.relational import latest_per_key, lookup

VERSION_COLUMNS = ("updated_at", "update_id")


def with_null_version(snapshot: DataFrame) -> DataFrame:
    """Add null version columns so that snapshot rows sort before every update."""
    return snapshot.withColumns(
        {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
        }
    )


def apply_change_feed(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Upsert the latest update for each key into the snapshot, replacing all rows for that key."""
    latest = latest_per_key(
        feed.select(*snapshot.columns, *VERSION_COLUMNS), [key], VERSION_COLUMNS
    )
    unchanged = lookup(snapshot, feed.select(key).distinct(), key, "left_anti")
    return unchanged.unionByName(latest.select(*snapshot.columns))


def get_newer_updates(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update per key, unless ``target`` has the same or a newer version."""
    version = struct(*VERSION_COLUMNS)
    return (
        latest_per_key(updates.select(*target.columns), [key], VERSION_COLUMNS)
        .join(target.select(key, version.alias("to_beat")), key, "left")
        .filter(col("to_beat").isNull() | (version > col("to_beat")))
        .drop("to_beat")
    )


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return changed rows with a ``change_type`` of inserted, updated or deleted (key only)."""
    values = struct(*[name for name in before.columns if name != key])
    old, new = col("old"), col("new")
    change_type = when(old.isNull(), "inserted").when(new.isNull(), "deleted")
    return (
        before.select(key, values.alias("old"))
        .join(after.select(key, values.alias("new")), key, "full")
        .filter(~old.eqNullSafe(new))
        .select(key, "new.*", change_type.otherwise("updated").alias("change_type"))
    )

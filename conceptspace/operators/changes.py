"""Change data capture (CDC): build record versions from a log of inserts, updates and deletes.

A version has ``record_id, changed_at, last_change_id, deleted`` plus content columns. Deletes are
kept as tombstones, so a late-arriving change can never overwrite a newer one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, when

from conceptspace.functions.ranking import top_n_per_group

CHANGE_SCHEMA = (
    "change_id bigint, op string, record_id bigint, id string, title string, text string, "
    "forum string, changed_at timestamp_ntz"
)
VERSION_SCHEMA = (
    "record_id bigint, changed_at timestamp_ntz, last_change_id bigint, deleted boolean"
)
VERSION_COLUMNS = ("record_id", "changed_at", "last_change_id", "deleted")
CONTENT_COLUMNS = ("id", "title", "text", "forum")


def is_deletion() -> Column:
    """Return whether a change is a delete. All other operations are upserts."""
    return col("op") == "delete"


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each change to a record version. Deletes become tombstones with null content."""
    return changes.select(
        "record_id",
        "changed_at",
        col("change_id").alias("last_change_id"),
        is_deletion().alias("deleted"),
        *(when(~is_deletion(), col(name)).alias(name) for name in CONTENT_COLUMNS),
    )


def snapshot_to_versions(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot records to baseline versions that are older than any change."""
    return snapshot.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "last_change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
        }
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record by timestamp, breaking ties by change id."""
    newest_first = [desc("changed_at"), desc("last_change_id")]
    return top_n_per_group(versions, ["record_id"], newest_first, 1).drop("rank")


def get_active_records(versions: DataFrame) -> DataFrame:
    """Return ``(record_id, id, title, text, forum, last_change_id)`` for non-deleted versions."""
    return versions.filter(~col("deleted")).select(
        "record_id", *CONTENT_COLUMNS, "last_change_id"
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``snapshot`` and return the active records."""
    changed_ids = changes.select("record_id").distinct()
    unchanged = snapshot_to_versions(
        snapshot.join(changed_ids, "record_id", "left_anti")
    )
    return get_active_records(unchanged).union(
        get_active_records(latest_versions(changes_to_versions(changes)))
    )


def get_upserted_texts(changes: DataFrame) -> DataFrame:
    """Return ``(change_id, record_id, id, title, text)`` for upserts, deduplicated by change id."""
    upserts = changes.filter(~is_deletion()).select(
        "change_id", "record_id", "id", "title", "text"
    )
    return upserts.dropDuplicates(["change_id"])

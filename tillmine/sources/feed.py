"""Deduplicate and apply the purchase feed, where each message is a full new or corrected row.

Messages may arrive late, out of order or more than once. The latest message per `row_id` takes
precedence, ordered by `received_at` with ties broken by the highest `message_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.operators.columns import require_columns
from tillmine.operators.ordering import top_k
from tillmine.runtime.sizing import measure
from tillmine.sources.store import Store, Upsert

VERSION_COLUMNS = ("received_at", "message_id")


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Drop duplicate deliveries by `message_id`."""
    return feed.dropDuplicates(["message_id"])


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each `row_id`."""
    require_columns(feed, ["row_id", *VERSION_COLUMNS], "purchase feed")
    return top_k(
        feed, 1, "_place", [F.desc(name) for name in VERSION_COLUMNS], ["row_id"]
    ).drop("_place")


def get_current_purchases(purchases: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest version of each purchase across both tables, without writing to a store."""
    require_columns(feed, purchases.columns, "feed merge")
    latest = measure(get_latest_messages(feed).select(*purchases.columns))
    unchanged = purchases.join(latest.select("row_id").join_side, "row_id", "anti")
    return latest.frame.unionByName(unchanged)


def apply_feed(purchases: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Upsert the feed into the store's copy of `purchases` and return the updated table.

    Only the first call reads `purchases`, for the initial load. Later calls read and write only
    the feed's rows, regardless of key distribution; stored keys are also scanned once the changed
    keys exceed the broadcast threshold. Each stored row keeps its message version, so replaying
    old messages is idempotent.
    """
    _upsert_feed(purchases, feed, store)
    return store.read("purchases").drop(*VERSION_COLUMNS)


def merge_feed(purchases: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Apply the feed and add `change_kind` relative to `purchases`: kept, updated or inserted."""
    _upsert_feed(purchases, feed, store)
    merged = store.read("purchases")
    is_unchanged = F.col("message_id").isNull()
    existing_keys = purchases.select("row_id", F.lit("updated").alias("change_kind"))
    changed = merged.where(~is_unchanged).join(
        existing_keys.hint("merge"), "row_id", "left"
    )
    unchanged = merged.where(is_unchanged).withColumn("change_kind", F.lit("kept"))
    return unchanged.unionByName(changed.fillna({"change_kind": "inserted"})).drop(
        *VERSION_COLUMNS
    )


def _upsert_feed(purchases: DataFrame, feed: DataFrame, store: Store) -> None:
    require_columns(purchases, ["row_id"], "feed merge")
    require_columns(feed, purchases.columns, "feed merge")
    latest = get_latest_messages(feed).select(*purchases.columns, *VERSION_COLUMNS)
    if not store.has("purchases"):
        null_versions = {
            name: F.lit(None).cast(feed.schema[name].dataType)
            for name in VERSION_COLUMNS
        }
        store.commit(
            {
                "purchases": Upsert(
                    purchases.withColumns(null_versions), ["row_id"], VERSION_COLUMNS
                )
            }
        )
    store.commit({"purchases": Upsert(latest, ["row_id"], VERSION_COLUMNS)})

"""Which account takes over each merged one, when accounts are merged in chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_merges(events: DataFrame, ids: DataFrame) -> DataFrame:
    """(customer_id, merged_into): the merge that counts for each account.

    Merges between two different accounts of ``ids`` count, the one recorded last; of
    several at that moment, the one into the greatest id.
    """
    merges = events.filter((F.upper(F.trim("event_type")) == "MERGE") & (F.col("customer_id") != F.col("merged_into")))
    known = merges.join(ids.select("customer_id"), "customer_id", "left_semi")
    known = known.join(ids.select(F.col("customer_id").alias("merged_into")), "merged_into", "left_semi")
    last = known.groupBy("customer_id").agg(F.max(F.struct("event_at", "merged_into")).alias("_last"))
    return last.select("customer_id", F.col("_last.merged_into").alias("merged_into"))


def final_accounts(merges: DataFrame) -> DataFrame:
    """(customer_id, remaining_id) for every account whose chain of merges ends.

    Pointer doubling: in each pass, every account takes over where its present target
    points to, so a chain of a thousand merges takes about ten passes. An account whose
    chain runs into a loop has no row. Passes are checkpointed to the shared folder.
    """
    reach = merges.select("customer_id", F.col("merged_into").alias("remaining_id")).checkpoint()
    accounts, steps = reach.count(), 1
    while True:
        onward = reach.select(F.col("customer_id").alias("remaining_id"), F.col("remaining_id").alias("_next"))
        moved = reach.join(onward, "remaining_id", "left").select(
            "customer_id", F.coalesce("_next", "remaining_id").alias("remaining_id"), F.col("_next").isNotNull().alias("_moved")
        )
        moved = moved.checkpoint()
        # No chain without a loop is longer than the number of merged accounts.
        if steps > accounts or moved.filter("_moved").isEmpty():
            return moved.filter("not _moved").drop("_moved")
        reach, steps = moved.drop("_moved"), steps * 2


def deleted_accounts(events: DataFrame) -> DataFrame:
    """Ids that some deletion request names."""
    return events.filter(F.upper(F.trim("event_type")) == "DELETE").select("customer_id").filter("customer_id is not null").distinct()

"""Merging later deliveries into a stored money log, keeping what they replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.sources.logs import EVENT_KEY


def merged(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The log after the batch: one row per event, in one shuffle.

    ``log`` holds deliveries or the result of an earlier merge. ``batch`` has the same
    columns, with the arrival as ``created_at``, plus ``entry_id``, which decides between
    equal arrivals. A delivery replaces a stored row only if it arrived later, so
    merging a batch again changes nothing. ``first_seen_at`` is the event's earliest
    arrival and ``replaced`` the stored content that this merge replaced, else null.
    """
    payload = [c for c in log.columns if c not in (*EVENT_KEY, "first_seen_at", "replaced")]
    first_seen = "first_seen_at" if "first_seen_at" in log.columns else "created_at"
    stored = log.select(*EVENT_KEY, F.struct(*payload).alias("row"), F.col(first_seen).alias("seen"), F.lit(True).alias("stored"), F.lit("").alias("entry_id"))
    new = batch.select(*EVENT_KEY, F.struct(*payload).alias("row"), F.col("created_at").alias("seen"), F.lit(False).alias("stored"), "entry_id")
    arrival = F.struct("row.created_at", "stored", "entry_id")
    latest = (
        stored.union(new)
        .groupBy(*EVENT_KEY)
        .agg(
            F.max_by(F.struct("row", "stored"), arrival).alias("latest"),
            F.max_by("row", F.when(F.col("stored"), F.col("row.created_at"))).alias("before"),
            F.min("seen").alias("first_seen_at"),
        )
    )
    return latest.select(*EVENT_KEY, "latest.row.*", "first_seen_at", F.when(~F.col("latest.stored"), F.col("before")).alias("replaced"))


def changes(log: DataFrame, event_type: str, fee_column: str) -> DataFrame:
    """Events of a merged log whose content the merge changed, before and after.

    Spelling alone is no change: term ids compare with their prefix, accounts by their
    digits, amounts as integers. A stored account or amount that isn't valid is null
    and differs from every value.
    """
    amounts = ["assets", "shares", "total_shares", fee_column]

    def content(prefix: str) -> list[Column]:
        return [
            C.normalize_term(f"{prefix}term_id").alias("term_id"),
            F.col(f"{prefix}curve_id").alias("curve_id"),
            C.account_key(f"{prefix}receiver").alias("receiver"),
            C.account_key(f"{prefix}sender").alias("sender"),
            *[C.amount(f"{prefix}{a}").alias(a) for a in amounts],
        ]

    both = log.where("replaced is not null").select(*EVENT_KEY, F.struct(*content("replaced.")).alias("old"), F.struct(*content("")).alias("new"))

    def place(side: str) -> Column:
        return F.struct(f"{side}.receiver", f"{side}.term_id", f"{side}.curve_id")

    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(event_type).alias("event_type"),
        *EVENT_KEY,
        C.checksum("old.receiver").alias("old_receiver"),
        C.checksum("new.receiver").alias("new_receiver"),
        F.col("old.assets").alias("old_assets"),
        F.col("new.assets").alias("new_assets"),
        F.col("old.total_shares").alias("old_total_shares"),
        F.col("new.total_shares").alias("new_total_shares"),
        (~place("old").eqNullSafe(place("new"))).alias("moved"),
    )

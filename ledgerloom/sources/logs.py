"""Typed event logs: one row per event, latest delivery, validated and normalised.

Every derived table depends only on the deduplicated event set. An event is
identified by (transaction_hash, log_index); of its deliveries the one with the
latest ``created_at`` (arrival) supplies the payload. Validation then drops
events whose amounts or accounts are not usable:

* amounts must be 1 to 38 ASCII digits (exact ``decimal(38,0)``);
* accounts must be 40 hex digits with an optional ``0x``; they are grouped by
  their lower-case digits and printed in EIP-55 case only on output. Money
  logs flag rows with a bad account as ``accounts_ok = false``, and the tables
  drop them;
* term ids get a ``0x`` prefix when neither ``0x`` nor ``0X`` leads.

Deduplication is an aggregate with a partial (map-side) phase, so repeated
deliveries collapse before the shuffle, and event keys are near-unique so no
task receives a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.sources.tables import Tables

EVENT_KEY = ["transaction_hash", "log_index"]


def latest_delivery(df: DataFrame, arrival: str = "created_at", columns: list[str] | None = None) -> DataFrame:
    """One row per (transaction_hash, log_index): the latest-arriving delivery.

    Adds ``first_seen_at`` (earliest arrival) and ``deliveries`` (rows seen,
    copies included). ``columns`` limits the payload kept, so the scan reads
    only those columns.
    """
    payload = [c for c in (columns or df.columns) if c not in EVENT_KEY and c != arrival] + [arrival]
    return (
        df.groupBy(*EVENT_KEY)
        .agg(
            F.max_by(F.struct(*payload), F.col(arrival)).alias("_row"),
            F.min(arrival).alias("first_seen_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select(*EVENT_KEY, "_row.*", "first_seen_at", "deliveries")
    )


def _money_columns(df: DataFrame, amount_cols: list[str]) -> DataFrame:
    ok = F.lit(True)
    for c in amount_cols:
        ok = ok & C.amount_valid(c)
    accounts_ok = C.account_valid("sender") & C.account_valid("receiver")
    out = df.filter(ok).select(
        *EVENT_KEY,
        "block_number",
        "block_timestamp",
        C.normalize_term("term_id").alias("term_id"),
        "curve_id",
        C.account_key("sender").alias("sender_key"),
        C.account_key("receiver").alias("receiver_key"),
        *[C.amount(c).alias(c) for c in amount_cols],
        F.col("vault_type").cast("smallint").alias("vault_type"),
        accounts_ok.alias("accounts_ok"),
    )
    return out


# columns every derived table reads from a log row, besides its payload
ORDER_COLUMNS = ["block_number", "block_timestamp", "created_at"]
MONEY_COLUMNS = ["term_id", "curve_id", "sender", "receiver", "vault_type"]
DEPOSIT_AMOUNTS = ["assets", "assets_after_fees", "shares", "total_shares"]
REDEEM_AMOUNTS = ["assets", "fees", "shares", "total_shares"]
PRICE_AMOUNTS = ["share_price", "total_assets", "total_shares"]


def valid_deposits(events: DataFrame) -> DataFrame:
    """Valid deposits among events with one row each, keyed by account digits; amounts as decimals."""
    return _money_columns(events, DEPOSIT_AMOUNTS)


def valid_redeems(events: DataFrame) -> DataFrame:
    return _money_columns(events, REDEEM_AMOUNTS)


def valid_prices(events: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in PRICE_AMOUNTS:
        ok = ok & C.amount_valid(c)
    return events.filter(ok).select(
        *EVENT_KEY,
        "block_number",
        "block_timestamp",
        C.normalize_term("term_id").alias("term_id"),
        "curve_id",
        *[C.amount(c).alias(c) for c in PRICE_AMOUNTS],
        F.col("vault_type").cast("smallint").alias("vault_type"),
    )


def valid_atoms(events: DataFrame) -> DataFrame:
    data, raw_data, _ = C.decode_hex_payload("atom_data")
    return events.filter(C.account_valid("creator")).select(
        *EVENT_KEY,
        "block_number",
        "block_timestamp",
        C.normalize_term("term_id").alias("term_id"),
        C.account_key("creator").alias("creator_key"),
        "atom_wallet",
        data.alias("data"),
        raw_data.alias("raw_data"),
    )


def valid_triples(events: DataFrame) -> DataFrame:
    return events.filter(C.account_valid("creator")).select(
        *EVENT_KEY,
        "block_number",
        "block_timestamp",
        C.normalize_term("term_id").alias("term_id"),
        C.normalize_term("subject_id").alias("subject_id"),
        C.normalize_term("predicate_id").alias("predicate_id"),
        C.normalize_term("object_id").alias("object_id"),
        C.account_key("creator").alias("creator_key"),
    )


def clean_deposits(raw: DataFrame) -> DataFrame:
    """Deduplicated, valid deposits."""
    return valid_deposits(latest_delivery(raw, columns=[*ORDER_COLUMNS, *MONEY_COLUMNS, *DEPOSIT_AMOUNTS]))


def clean_redeems(raw: DataFrame) -> DataFrame:
    return valid_redeems(latest_delivery(raw, columns=[*ORDER_COLUMNS, *MONEY_COLUMNS, *REDEEM_AMOUNTS]))


def clean_prices(raw: DataFrame) -> DataFrame:
    return valid_prices(latest_delivery(raw, columns=[*ORDER_COLUMNS, "term_id", "curve_id", "vault_type", *PRICE_AMOUNTS]))


def clean_atoms(raw: DataFrame) -> DataFrame:
    return valid_atoms(latest_delivery(raw, columns=[*ORDER_COLUMNS, "term_id", "creator", "atom_wallet", "atom_data"]))


def clean_triples(raw: DataFrame) -> DataFrame:
    return valid_triples(latest_delivery(raw, columns=[*ORDER_COLUMNS, "term_id", "subject_id", "predicate_id", "object_id", "creator"]))


def as_merged(batch: DataFrame) -> DataFrame:
    """Deliveries in the shape of a merged log, each counting as one."""
    return batch.withColumn("first_seen_at", F.col("created_at")).withColumn("deliveries", F.lit(1).cast("bigint"))


def merge_deliveries(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge new deliveries into a merged log: latest payload, earliest arrival, delivery count.

    ``stored`` rows already carry ``first_seen_at`` and ``deliveries``.
    """
    payload = [c for c in batch.columns if c not in EVENT_KEY]
    fresh = as_merged(batch)
    rows = fresh if stored is None else stored.unionByName(fresh)
    return (
        rows.groupBy(*EVENT_KEY)
        .agg(
            F.max_by(F.struct(*payload), F.col("created_at")).alias("_row"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.sum("deliveries").cast("bigint").alias("deliveries"),
        )
        .select(*EVENT_KEY, "_row.*", "first_seen_at", "deliveries")
    )


@dataclass
class LedgerLogs:
    """The five typed logs after deduplication and validation."""

    atoms: DataFrame
    triples: DataFrame
    deposits: DataFrame
    redeems: DataFrame
    prices: DataFrame

    @classmethod
    def from_raw(
        cls,
        atoms: DataFrame,
        triples: DataFrame,
        deposits: DataFrame,
        redeems: DataFrame,
        prices: DataFrame,
    ) -> "LedgerLogs":
        return cls(
            clean_atoms(atoms),
            clean_triples(triples),
            clean_deposits(deposits),
            clean_redeems(redeems),
            clean_prices(prices),
        )

    def checkpointed(self) -> "LedgerLogs":
        """The same logs, deduplicated once and stored in the checkpoint folder.

        For jobs that derive several tables from the logs: each log's
        deduplication shuffle then runs once instead of once per table, and
        the lineage is cut so a lost executor does not redo it. Without a
        checkpoint folder the logs are returned as they are.
        """
        if not self.deposits.sparkSession.sparkContext.getCheckpointDir():
            return self
        return LedgerLogs(*[df.checkpoint(eager=True) for df in (self.atoms, self.triples, self.deposits, self.redeems, self.prices)])

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LedgerLogs":
        t = Tables(spark, data_dir)
        return cls.from_raw(
            t.atom_created_events,
            t.triple_created_events,
            t.deposited_events,
            t.redeemed_events,
            t.share_price_changed_events,
        )

"""Reconciliation between the live tables and the snapshot recomputation.

The live side follows the streaming rules (redeems credited to the receiver,
deposit-only vault stubs, the term registry); the snapshot side follows the
materialised-view rules (redeems credited to the sender, priced vaults only,
term totals per vault type, one atom or triple row per creation event).
Diffs are full outer joins on the key with null-safe value comparison; only
differing rows are emitted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.plans.ledger import LedgerModel
from ledgerloom.sources.logs import LedgerLogs

MISSING_IN_PUBLIC = "MISSING_IN_PUBLIC"
MISSING_IN_SNAPSHOT = "MISSING_IN_SNAPSHOT"
VALUE_MISMATCH = "VALUE_MISMATCH"


def diff_tables(live: DataFrame, snapshot: DataFrame, key: list[str], compared: dict[str, str]) -> DataFrame:
    """Rows whose key is on one side only, or whose compared values differ.

    ``compared`` maps a source column to its output stem: ``public_<stem>``
    and ``snapshot_<stem>``.
    """
    l = live.select(*key, *[F.col(c).alias(f"public_{s}") for c, s in compared.items()], F.lit(True).alias("_pub"))
    s = snapshot.select(
        *key, *[F.col(c).alias(f"snapshot_{s}") for c, s in compared.items()], F.lit(True).alias("_snap")
    )
    j = l.join(s, key, "full_outer")
    differs = reduce(
        lambda a, b: a | b, [~F.col(f"public_{st}").eqNullSafe(F.col(f"snapshot_{st}")) for st in compared.values()]
    )
    kind = (
        F.when(F.col("_pub").isNull(), F.lit(MISSING_IN_PUBLIC))
        .when(F.col("_snap").isNull(), F.lit(MISSING_IN_SNAPSHOT))
        .when(differs, F.lit(VALUE_MISMATCH))
    )
    cols = [c for st in compared.values() for c in (f"public_{st}", f"snapshot_{st}")]
    return j.withColumn("diff_type", kind).filter(F.col("diff_type").isNotNull()).select(*key, "diff_type", *cols)


def live_model(logs: LedgerLogs) -> LedgerModel:
    return LedgerModel(logs, redeem_account="receiver", include_unpriced=True)


def snapshot_model(logs: LedgerLogs) -> LedgerModel:
    return LedgerModel(logs, redeem_account="sender", include_unpriced=False)


def snapshot_terms(snapshot: LedgerModel) -> DataFrame:
    """Snapshot term totals per id, summed over its vault types."""
    return snapshot.term_rollup.groupBy("id").agg(
        F.sum("total_assets").alias("total_assets"), F.sum("total_market_cap").alias("total_market_cap")
    )


def snapshot_atoms(logs: LedgerLogs) -> DataFrame:
    """One atom row per distinct creation event, not reduced per term."""
    return logs.atoms.select(
        "term_id", F.col("atom_wallet").alias("wallet_id"), C.checksum("creator_key").alias("creator_id"), "data"
    )


def snapshot_triples(logs: LedgerLogs) -> DataFrame:
    return logs.triples.select(
        "term_id", "subject_id", "predicate_id", "object_id", C.checksum("creator_key").alias("creator_id")
    )


def diff_position(live: LedgerModel, snapshot: LedgerModel) -> DataFrame:
    return diff_tables(
        live.position,
        snapshot.position,
        ["account_id", "term_id", "curve_id"],
        {
            "shares": "shares",
            "total_deposit_assets_after_total_fees": "deposits",
            "total_redeem_assets_for_receiver": "redeems",
        },
    )


def diff_vault(live: LedgerModel, snapshot: LedgerModel) -> DataFrame:
    return diff_tables(
        live.vault,
        snapshot.vault,
        ["term_id", "curve_id"],
        {c: c for c in ("total_shares", "total_assets", "market_cap", "position_count")},
    )


def diff_term(live: LedgerModel, snapshot: LedgerModel) -> DataFrame:
    return diff_tables(
        live.term,
        snapshot_terms(snapshot),
        ["id"],
        {"total_assets": "total_assets", "total_market_cap": "total_market_cap"},
    )


def diff_atom(live: LedgerModel, logs: LedgerLogs) -> DataFrame:
    return diff_tables(
        live.atom,
        snapshot_atoms(logs),
        ["term_id"],
        {"wallet_id": "wallet_id", "creator_id": "creator_id", "data": "data"},
    )


def diff_triple(live: LedgerModel, logs: LedgerLogs) -> DataFrame:
    return diff_tables(
        live.triple,
        snapshot_triples(logs),
        ["term_id"],
        {c: c for c in ("subject_id", "predicate_id", "object_id", "creator_id")},
    )


# Measures summed per table when live and snapshot are compared as a whole.
SUMMARY_MEASURES = {
    "position": ["shares", "total_deposit_assets_after_total_fees", "total_redeem_assets_for_receiver"],
    "atom": [],
    "triple": [],
    "vault": ["total_shares", "total_assets", "market_cap", "position_count"],
    "triple_vault": ["total_shares", "total_assets", "market_cap", "position_count"],
    "term": ["total_assets", "total_market_cap"],
    "triple_term": ["total_assets", "total_market_cap", "total_position_count"],
    "predicate_object": ["triple_count", "total_position_count", "total_market_cap"],
    "subject_predicate": ["triple_count", "total_position_count", "total_market_cap"],
}


def _profile(df: DataFrame, table: str, measures: list[str], prefix: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_count")]
    aggs += [F.sum(m).cast("string").alias(f"{prefix}_{m}") for m in measures]
    return df.agg(*aggs).withColumn("table_name", F.lit(table))


def reconcile_summary(live: LedgerModel, snapshot: LedgerModel, logs: LedgerLogs) -> DataFrame:
    """One row per derived table: row counts, and sums of its measures, side by side.

    Each side is reduced to a single row by a global aggregate before the two
    are joined, so the comparison itself moves no data. Sums are compared
    null-safely, so two empty tables match.
    """
    snap_tables = {
        "position": snapshot.position,
        "atom": snapshot_atoms(logs),
        "triple": snapshot_triples(logs),
        "vault": snapshot.vault,
        "triple_vault": snapshot.triple_vault,
        "term": snapshot_terms(snapshot),
        "triple_term": snapshot.triple_term,
        "predicate_object": snapshot.predicate_object,
        "subject_predicate": snapshot.subject_predicate,
    }
    rows = []
    for table, measures in SUMMARY_MEASURES.items():
        pub = _profile(live.table(table), table, measures, "p")
        snap = _profile(snap_tables[table], table, measures, "s")
        j = pub.join(snap, "table_name")
        parts = [F.when(F.col("p_count") != F.col("s_count"), F.format_string("row count: %d vs %d", "p_count", "s_count"))]
        parts += [
            F.when(
                ~F.col(f"p_{m}").eqNullSafe(F.col(f"s_{m}")),
                F.format_string(f"{m}: %s vs %s", F.coalesce(F.col(f"p_{m}"), F.lit("null")), F.coalesce(F.col(f"s_{m}"), F.lit("null"))),
            )
            for m in measures
        ]
        text = F.concat_ws("; ", *parts)
        rows.append(
            j.select(
                "table_name",
                F.col("p_count").alias("public_count"),
                F.col("s_count").alias("snapshot_count"),
                (F.col("p_count") == F.col("s_count")).alias("count_match"),
                F.when(text == "", F.lit("All metrics match")).otherwise(text).alias("metric_diffs"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def ledger_audit(live: LedgerModel, raw_logs: list[DataFrame]) -> DataFrame:
    """Three consistency checks over the derived tables.

    ``raw_logs`` are the typed logs as delivered; the event total counts their
    distinct (transaction_hash, log_index) keys together.
    """
    keys = reduce(DataFrame.unionByName, [df.select("transaction_hash", "log_index") for df in raw_logs])
    events = keys.distinct().agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("event_count").alias("check_name"), "value"
    )
    counts = live.position.groupBy("term_id", "curve_id").agg(F.count_if(F.col("shares") > 0).alias("actual"))
    mismatch = (
        live.vault.join(counts, ["term_id", "curve_id"], "left")
        .filter(F.col("position_count") != F.coalesce("actual", F.lit(0)))
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("position_count_mismatch").alias("check_name"), "value")
    )
    zero = F.lit(0)
    zeros = (
        live.triple_vault.filter(
            (F.col("total_shares") == zero)
            & (F.col("total_assets") == zero)
            & (F.col("position_count") == zero)
            & (F.col("market_cap") == zero)
        )
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.lit("zero_triple_vaults").alias("check_name"), "value")
    )
    out = events.unionByName(mismatch).unionByName(zeros)
    return out.select(
        "check_name",
        F.col("value").cast("bigint").alias("value"),
        F.when(F.col("check_name") == "event_count", F.col("value") > 0).otherwise(F.col("value") == 0).alias("ok"),
    )

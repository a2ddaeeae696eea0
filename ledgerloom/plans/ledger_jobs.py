"""Ledger jobs over a folder of typed-log tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads the logs it needs, derives its table through
:class:`LedgerModel`, and returns a lazy DataFrame. Jobs whose result is a
stored table (position, vault, term, triple_vault, triple_term and the pair
rollups) write it as a published version under the session's shared
checkpoint folder and return the stored rows, which also cuts the lineage for
any caller that reuses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.operators import history, reconcile, rollups, serving, state
from ledgerloom.plans import snapshot, storage
from ledgerloom.plans.ledger import LedgerModel
from ledgerloom.session import work_dir
from ledgerloom.sources.logs import LedgerLogs, clean_deposits, clean_prices, latest_delivery
from ledgerloom.sources.tables import TYPED_LOGS, Tables


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = work_dir(spark, name)
    storage.write_table(spark, df, root, name)
    return storage.read_table(spark, root, name)


# --- state -----------------------------------------------------------------


def atom_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return LedgerModel.read(spark, data_dir).atom


def triple_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return LedgerModel.read(spark, data_dir).triple


def position_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = LedgerLogs.read(spark, data_dir)
    return state.position_balance(logs.deposits, logs.redeems)


def position_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = LedgerLogs.read(spark, data_dir)
    return state.position_flows(logs.deposits, logs.redeems)


def position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, LedgerModel.read(spark, data_dir).position, "position")


def vault_price_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return state.vault_price_state(clean_prices(t.share_price_changed_events))


def vault_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return state.vault_unpriced(clean_deposits(t.deposited_events), clean_prices(t.share_price_changed_events))


def vault_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.vault_market_cap(vault_price_state(spark, data_dir))


def vault_position_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.vault_position_count(LedgerModel.read(spark, data_dir).position)


def vault(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, LedgerModel.read(spark, data_dir).vault, "vault")


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits and redeems whose reported balance doesn't follow from the one before: a sign of missing or altered events."""
    logs = LedgerLogs.read(spark, data_dir)
    return history.balance_breaks(logs.deposits, logs.redeems)


def vault_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, value, flows and holders of every vault day by day."""
    logs = LedgerLogs.read(spark, data_dir)
    return history.vault_history(logs.prices, logs.deposits, logs.redeems)


# --- rollups ---------------------------------------------------------------


def term_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return LedgerModel.read(spark, data_dir).term_rollup


def term_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, LedgerModel.read(spark, data_dir).term, "term")


def triple_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, LedgerModel.read(spark, data_dir).triple_vault, "triple_vault")


def triple_vault_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    m = LedgerModel.read(spark, data_dir)
    return rollups.triple_vault_both_sides(m.triple, m.vault)


def triple_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, LedgerModel.read(spark, data_dir).triple_term, "triple_term")


def predicate_object(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, LedgerModel.read(spark, data_dir).predicate_object, "predicate_object")


def subject_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, LedgerModel.read(spark, data_dir).subject_predicate, "subject_predicate")


# --- serving ---------------------------------------------------------------


def top_vaults_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_vaults_by_market_cap(LedgerModel.read(spark, data_dir).vault)


def top_terms_by_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_terms_by_assets(LedgerModel.read(spark, data_dir).term)


def top_triples_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_triples_by_market_cap(LedgerModel.read(spark, data_dir).triple_term)


def top_predicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_predicate_objects(LedgerModel.read(spark, data_dir).predicate_object)


def recent_vaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.recent_vaults(vault_price_state(spark, data_dir))


def active_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.active_positions(LedgerModel.read(spark, data_dir).position)


def triple_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    m = LedgerModel.read(spark, data_dir)
    return serving.triple_lookup(m.triple, m.atom)


def account_holdings_value(spark: SparkSession, data_dir: str) -> DataFrame:
    m = LedgerModel.read(spark, data_dir)
    return serving.account_holdings_value(m.position, m.vault)


MONEY_LOGS = (
    ("deposited_events", "Deposited", "assets", True),
    ("redeemed_events", "Redeemed", "assets", True),
    ("share_price_changed_events", "SharePriceChanged", "share_price", False),
)
HISTORY_COLUMNS = ["block_number", "block_timestamp", "created_at", "term_id"]


def _history_rows(d: DataFrame, event: str, amount: str, accounts: bool) -> DataFrame:
    none = F.lit(None).cast("string")
    return d.select(
        F.lit(event).alias("event_type"),
        "transaction_hash",
        "log_index",
        "block_number",
        "block_timestamp",
        F.col(amount).alias("amount"),
        C.normalize_term("term_id").alias("term_id"),
        (F.col("sender") if accounts else none).alias("sender"),
        (F.col("receiver") if accounts else none).alias("receiver"),
    )


def money_event_log(tables: Tables) -> DataFrame:
    """Deposits, redeems and price changes as one deduplicated audit log."""
    parts = []
    for name, event, amount, accounts in MONEY_LOGS:
        cols = HISTORY_COLUMNS + [amount] + (["sender", "receiver"] if accounts else [])
        parts.append(_history_rows(latest_delivery(getattr(tables, name), columns=cols), event, amount, accounts))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_spellings(term: str) -> list[str]:
    """Delivered spellings that normalise to ``term``: itself, and without its '0x' prefix."""
    if not term.startswith(("0x", "0X")):
        return ["0x" + term, term]
    return [term, term[2:]] if term.startswith("0x") and len(term) > 2 else [term]


def event_history_for(
    tables: Tables, term: str, account: str | None = None, first_block: int | None = None, last_block: int | None = None
) -> DataFrame:
    """Money events of one term, optionally of one account and a block range.

    The term's delivered spellings are pushed into the Parquet scan; every
    delivery of the events found is then read back by key (a later delivery
    may carry a corrected payload), so only those events are deduplicated.
    """
    target = C.normalize_term(F.lit(term))
    parts = []
    for name, event, amount, accounts in MONEY_LOGS:
        raw = getattr(tables, name)
        keys = raw.filter(F.col("term_id").isin(*raw_spellings(term))).select("transaction_hash", "log_index").distinct()
        events = raw.join(keys, ["transaction_hash", "log_index"], "left_semi")
        cols = HISTORY_COLUMNS + [amount] + (["sender", "receiver"] if accounts else [])
        parts.append(_history_rows(latest_delivery(events, columns=cols), event, amount, accounts))
    log = parts[0].unionByName(parts[1]).unionByName(parts[2])
    cond = F.col("term_id") == target
    if first_block is not None:
        cond = cond & (F.col("block_number") >= first_block)
    if last_block is not None:
        cond = cond & (F.col("block_number") <= last_block)
    if account is not None:
        a = F.lower(F.lit(account))
        cond = cond & ((F.lower("sender") == a) | (F.lower("receiver") == a))
    return log.filter(cond).select(
        "event_type", "transaction_hash", "log_index", "block_number", "block_timestamp", "amount"
    )


def busiest_term(tables: Tables) -> str | None:
    """The term with the most distinct money events (ties to the smallest id).

    One aggregate and a top-1; only that single id reaches the driver.
    """
    row = (
        money_event_log(tables)
        .groupBy("term_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("term_id"))
        .limit(1)
        .collect()
    )
    return row[0]["term_id"] if row else None


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit history of the busiest term over the whole block range."""
    t = Tables(spark, data_dir)
    term = busiest_term(t)
    return event_history_for(t, term if term is not None else "0x")


# --- reconciliation --------------------------------------------------------


def _models(spark: SparkSession, data_dir: str):
    logs = LedgerLogs.read(spark, data_dir)
    return logs, reconcile.live_model(logs), reconcile.snapshot_model(logs)


def diff_position(spark: SparkSession, data_dir: str) -> DataFrame:
    _, live, snap = _models(spark, data_dir)
    return reconcile.diff_position(live, snap)


def diff_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    _, live, snap = _models(spark, data_dir)
    return reconcile.diff_vault(live, snap)


def diff_term(spark: SparkSession, data_dir: str) -> DataFrame:
    _, live, snap = _models(spark, data_dir)
    return reconcile.diff_term(live, snap)


def diff_atom(spark: SparkSession, data_dir: str) -> DataFrame:
    logs, live, _ = _models(spark, data_dir)
    return reconcile.diff_atom(live, logs)


def diff_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    logs, live, _ = _models(spark, data_dir)
    return reconcile.diff_triple(live, logs)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary over eighteen derived tables; the cleaned logs are checkpointed once for all."""
    logs = LedgerLogs.read(spark, data_dir).checkpointed()
    return reconcile.reconcile_summary(reconcile.live_model(logs), reconcile.snapshot_model(logs), logs)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    logs = LedgerLogs.read(spark, data_dir)
    return reconcile.ledger_audit(reconcile.live_model(logs), [getattr(t, n) for n in TYPED_LOGS])


def claim_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much is staked for and against every claim, and by how many accounts."""
    model = LedgerModel.read(spark, data_dir)
    holders = state.position_totals(state.position_rows(state.money_events(model.logs.deposits, model.logs.redeems))).where("newest.total_shares > 0")
    return rollups.claim_support(model.triple, model.vault, holders)


def ledger_snapshot_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all nine tables as new published versions; one status row per table."""
    logs = LedgerLogs.read(spark, data_dir).checkpointed()
    report = snapshot.rebuild(spark, logs, work_dir(spark, "snapshot"))
    return report.select("table_name", "row_count", "status")


# Reference SQL (DuckDB dialect) over the same tables, registered as views by
# their names. Tests compare the Spark jobs with these statements.

VAULT_PRICE_STATE_SQL = """
WITH d AS (
  SELECT transaction_hash, log_index, arg_max(COLUMNS(* EXCLUDE (transaction_hash, log_index)), created_at)
  FROM share_price_changed_events GROUP BY transaction_hash, log_index
),
v AS (
  SELECT CASE WHEN starts_with(term_id, '0x') OR starts_with(term_id, '0X') THEN term_id ELSE '0x' || term_id END AS term_id,
         curve_id, share_price::DECIMAL(38,0) AS share_price, total_assets::DECIMAL(38,0) AS total_assets,
         total_shares::DECIMAL(38,0) AS total_shares, vault_type, block_number, log_index, block_timestamp
  FROM d
  WHERE regexp_full_match(share_price, '[0-9]{1,38}') AND regexp_full_match(total_assets, '[0-9]{1,38}')
    AND regexp_full_match(total_shares, '[0-9]{1,38}')
)
SELECT term_id, curve_id,
       arg_max(share_price, (block_number, log_index)) AS current_share_price,
       arg_max(total_assets, (block_number, log_index)) AS total_assets,
       arg_max(total_shares, (block_number, log_index)) AS total_shares,
       CASE arg_max(vault_type, (block_number, log_index)) WHEN 0 THEN 'Atom' WHEN 1 THEN 'Triple' WHEN 2 THEN 'CounterTriple' END AS vault_type,
       max(block_number) AS last_price_event_block,
       arg_max(log_index, (block_number, log_index)) AS last_price_event_log_index,
       min(block_timestamp) AS created_at,
       arg_max(block_timestamp, (block_number, log_index)) AS updated_at
FROM v GROUP BY term_id, curve_id
"""

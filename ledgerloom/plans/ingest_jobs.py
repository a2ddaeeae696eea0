"""Ingest and normalisation jobs: ``job(spark, data_dir) -> DataFrame``.

These read the raw stream entries or the stored logs and expose each step of
getting events into typed, deduplicated logs: envelope parsing, element
explosion, transaction flattening, routing, quarantine, typed logs, the
document store's records, and the per-column normalisations.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.operators import corrections
from ledgerloom.plans import storage
from ledgerloom.plans.buckets import BUCKETS, MANY_KEYS, BucketedTables, enough_buckets
from ledgerloom.session import work_dir
from ledgerloom.sources import documents as D
from ledgerloom.sources import stream as S
from ledgerloom.sources.logs import EVENT_KEY, as_merged, latest_delivery, merge_deliveries
from ledgerloom.sources.tables import LOG_EVENT_NAMES, TYPED_LOGS, Tables

LEDGER_NETWORK = "ledgernet"  # the network the ledger contract runs on
LEDGER_START_BLOCK = 21_000_000  # first block of the ledger's history
FEW_EVENTS = 1_000_000  # up to so many deliveries, a new log is merged in one go


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream_entries


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.with_reason(S.elements(_entries(spark, data_dir)))


# --- stream parsing --------------------------------------------------------


def stream_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _entries(spark, data_dir)
    no_body = F.coalesce(*[F.col(c) for c in S.BODY_FIELDS]).isNull()
    return e.groupBy("stream").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("entry_id").alias("distinct_entries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_if(no_body).cast("bigint").alias("no_body"),
    )


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.envelope_parse(_entries(spark, data_dir))


def envelope_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.elements(_entries(spark, data_dir)).select(
        "stream", "event_id", "element_index", "event_name", F.col("element_text").alias("element_json")
    )


def tx_info_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tx_info_flatten(S.elements(_entries(spark, data_dir)))


def event_route(spark: SparkSession, data_dir: str) -> DataFrame:
    els = S.elements(_entries(spark, data_dir))
    return els.groupBy(S.destination(F.col("event_name")).alias("destination")).agg(
        F.count(F.lit(1)).alias("events")
    )


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad entries and rejected elements, written as their own table."""
    q = S.quarantine(_entries(spark, data_dir))
    root = work_dir(spark, "quarantine")
    storage.write_table(spark, q, root, "quarantine")
    return storage.read_table(spark, root, "quarantine")


# --- typed logs from the stream -------------------------------------------


def _typed(spark: SparkSession, data_dir: str, event_name: str) -> DataFrame:
    return S.typed_log_rows(_checked(spark, data_dir), event_name)


def _money_output(rows: DataFrame, amounts: list[str]) -> DataFrame:
    return rows.select(
        "transaction_hash",
        "log_index",
        "block_number",
        C.normalize_term("term_id").alias("term_id"),
        "curve_id",
        C.checksum(C.account_key("sender")).alias("sender"),
        C.checksum(C.account_key("receiver")).alias("receiver"),
        *[C.amount(a).alias(a) for a in amounts],
        F.col("vault_type").cast("smallint").alias("vault_type"),
    )


def deposit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _typed(spark, data_dir, "Deposited")
    return _money_output(rows, ["assets", "assets_after_fees", "shares", "total_shares"])


def redeem_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _typed(spark, data_dir, "Redeemed")
    return _money_output(rows, ["assets", "fees", "shares", "total_shares"])


def price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _typed(spark, data_dir, "SharePriceChanged")
    return rows.select(
        "transaction_hash",
        "log_index",
        "block_number",
        C.normalize_term("term_id").alias("term_id"),
        "curve_id",
        *[C.amount(a).alias(a) for a in ("share_price", "total_assets", "total_shares")],
        F.col("vault_type").cast("smallint").alias("vault_type"),
    )


def atom_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _typed(spark, data_dir, "AtomCreated")
    data, raw, _ = C.decode_hex_payload("atom_data")
    return rows.select(
        "transaction_hash",
        "log_index",
        "block_number",
        C.normalize_term("term_id").alias("term_id"),
        C.checksum(C.account_key("creator")).alias("creator"),
        "atom_wallet",
        data.alias("atom_data"),
        raw.alias("raw_data"),
    )


def triple_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _typed(spark, data_dir, "TripleCreated")
    term = C.normalize_term("term_id")
    return rows.select(
        "transaction_hash",
        "log_index",
        "block_number",
        term.alias("term_id"),
        C.counter_term(term).alias("counter_term_id"),
        C.normalize_term("subject_id").alias("subject_id"),
        C.normalize_term("predicate_id").alias("predicate_id"),
        C.normalize_term("object_id").alias("object_id"),
        C.checksum(C.account_key("creator")).alias("creator"),
    )


def dirty_terms_of(checked: DataFrame) -> DataFrame:
    """Distinct normalised terms touched by good typed elements of a batch.

    A triple creation touches its term and its counter term.
    """
    el = F.col("element")
    good = checked.filter(F.col("reason").isNull() & F.col("event_name").isin(*S.SPECS))
    term = C.normalize_term(F.try_variant_get(el, "$.termId", "string"))
    is_triple = F.col("event_name") == "TripleCreated"
    ids = F.when(is_triple, F.array(term, C.counter_term(term))).otherwise(F.array(term))
    return good.select(F.explode(ids).alias("term_id")).filter(F.col("term_id").isNotNull()).distinct()


def dirty_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dirty_terms_of(_checked(spark, data_dir))


# --- document store --------------------------------------------------------


def atom_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.atom_documents(S.elements(_entries(spark, data_dir)))


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.account_dimension(atom_documents(spark, data_dir))


def atom_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.atom_count(atom_documents(spark, data_dir))


def generic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown events written to one document folder per lower-cased event name."""
    docs = D.generic_documents(S.elements(_entries(spark, data_dir)))
    root = work_dir(spark, "generic_documents")
    storage.write_table(spark, docs, root, "generic_documents", partition_by=["doc_table"])
    stored = storage.read_table(spark, root, "generic_documents")
    return stored.select("doc_table", "transaction_hash", "block_number", "fields")


# --- normalisation of stored logs ------------------------------------------


def normalize_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Tables(spark, data_dir).deposited_events
    block_hex = C.long_to_hex("block_number")
    return d.select(
        "transaction_hash",
        "log_index",
        F.col("term_id").alias("raw_term_id"),
        C.normalize_term("term_id").alias("term_id"),
        block_hex.alias("block_hex"),
        C.hex_to_long(block_hex).alias("block_back"),
    )


def decode_atom_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Tables(spark, data_dir).atom_created_events
    data, raw, ok = C.decode_hex_payload("atom_data")
    return a.select("transaction_hash", "log_index", "created_at", data.alias("data"), raw.alias("raw_data"), ok.alias("valid"))


def checksum_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct account spelling of the money logs with its EIP-55 form."""
    t = Tables(spark, data_dir)
    raw = reduce(
        DataFrame.unionByName,
        [getattr(t, n).select(F.col(c).alias("raw")) for n in ("deposited_events", "redeemed_events") for c in ("sender", "receiver")],
    ).filter(F.col("raw").isNotNull()).distinct()
    return raw.select(
        "raw",
        F.when(C.account_valid("raw"), C.checksum(C.account_key("raw"))).alias("canonical"),
        C.account_valid("raw").alias("valid"),
    )


def derive_counter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir).triple_created_events
    ids = t.select(C.normalize_term("term_id").alias("term_id")).distinct()
    return ids.select("term_id", C.counter_term("term_id").alias("counter_term_id"))


def cast_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Tables(spark, data_dir).deposited_events
    cols = ["assets", "assets_after_fees", "shares", "total_shares"]
    bad = reduce(lambda a, b: a + b, [F.when(C.amount(c).isNull(), 1).otherwise(0) for c in cols])
    return d.select(
        "transaction_hash", "log_index", "created_at", *[C.amount(c).alias(c) for c in cols], bad.cast("int").alias("bad_amounts")
    )


def create_log(store: BucketedTables, name: str, deliveries: DataFrame, buckets: int = BUCKETS) -> None:
    """Write a new log with one row per event.

    Most events are delivered once. In a large log these are written as they are read, and
    only the payloads of the others are shuffled to be merged.
    """
    merged, event = merge_deliveries(None, deliveries), F.xxhash64(*EVENT_KEY)
    n = deliveries.count()
    if n > FEW_EVENTS:
        path = f"{store.root}/working/{uuid.uuid4().hex[:16]}"
        deliveries.groupBy(event.alias("event")).count().where("count > 1").select("event").write.parquet(path)
        repeated = store.spark.read.schema("event long").parquet(path)
        if repeated.count() <= MANY_KEYS:
            marked = deliveries.join(F.broadcast(repeated), event == F.col("event"), "left")
            once = F.col("event").isNull() & F.col("created_at").isNotNull()
            merged = merge_deliveries(None, marked.where(~once).drop("event")).unionByName(as_merged(marked.where(once).drop("event")))
    store.create(name, merged, EVENT_KEY, enough_buckets(n, buckets))


def upsert_log(spark: SparkSession, state_dir: str, name: str, deliveries: DataFrame) -> BucketedTables:
    """Merge deliveries into the log ``name`` under ``state_dir``, which has one row per event.

    The log lies in hash buckets of the event key, and a batch adds its events to theirs.
    The first batch creates it.
    """
    store = BucketedTables(spark, state_dir)
    if name in store:
        stored = store.rows_of(name, deliveries, EVENT_KEY)
        store.replace(name, merge_deliveries(stored, deliveries), deliveries)
    else:
        create_log(store, name, deliveries)
    store.commit(0 if store.batch is None else store.batch + 1)
    return store


def event_log_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The deposit log merged into the stored one: a row per event with its latest delivery."""
    store = upsert_log(spark, state_dir or work_dir(spark, "deposit_log"), "deposited_events", Tables(spark, data_dir).deposited_events)
    out = store.read("deposited_events")
    return out.select(
        "transaction_hash",
        "log_index",
        "block_number",
        "term_id",
        "curve_id",
        "sender",
        "receiver",
        "assets",
        "assets_after_fees",
        "shares",
        "total_shares",
        F.col("vault_type").cast("smallint").alias("vault_type"),
        "first_seen_at",
        "deliveries",
    )


def corrected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored deposits and redeems whose content the stream's deliveries change, before and after.

    Both merged logs are written first, one row per event; the report reads them.
    """
    t = Tables(spark, data_dir)
    entries = t.stream_entries.unionByName(t.stream_corrections)
    checked = S.with_reason(S.elements(entries))
    root = work_dir(spark, "merged_logs")
    reports = []
    for name, fee_column in (("deposited_events", "assets_after_fees"), ("redeemed_events", "fees")):
        event = LOG_EVENT_NAMES[name]
        batch = S.typed_log_rows(checked, event, keep=("entry_id",))
        storage.write_table(spark, corrections.merged(getattr(t, name), batch), root, name)
        reports.append(corrections.changes(storage.read_table(spark, root, name), event, fee_column))
    return reports[0].unionByName(reports[1])


def generic_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    g = latest_delivery(Tables(spark, data_dir).generic_events)
    return g.select(
        "transaction_hash",
        "log_index",
        "event_name",
        "event_data",
        "first_seen_at",
        F.try_parse_json("event_data").isNotNull().alias("parsed"),
    )


def all_log_rows(tables: Tables) -> DataFrame:
    """Every delivery of the six logs with its event name; no deduplication."""
    parts = [
        getattr(tables, n).select(
            F.lit(LOG_EVENT_NAMES[n]).alias("event_name"), "transaction_hash", "log_index", "block_number", "created_at", "network", "address"
        )
        for n in TYPED_LOGS
    ]
    parts.append(
        tables.generic_events.select("event_name", "transaction_hash", "log_index", "block_number", "created_at", "network", "address")
    )
    return reduce(DataFrame.unionByName, parts)


def event_scope_filter_for(
    tables: Tables, network: str, contract: str, start_block: int, names: tuple[str, ...] = tuple(S.SPECS)
) -> DataFrame:
    """Deliveries of the listed events of one contract on one network from a block on."""
    rows = all_log_rows(tables)
    cond = (
        (F.col("network") == network)
        & (F.lower("address") == contract.lower())
        & (F.col("block_number") >= start_block)
        & F.col("event_name").isin(*names)
    )
    return rows.filter(cond).select("event_name", "transaction_hash", "log_index", "block_number", "created_at")


def ledger_contract(tables: Tables) -> str | None:
    """The ledger contract: the address that emitted the most log rows (one value to the driver)."""
    row = (
        all_log_rows(tables)
        .groupBy(F.lower("address").alias("address"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("address"))
        .limit(1)
        .collect()
    )
    return row[0]["address"] if row else None


def event_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return event_scope_filter_for(t, LEDGER_NETWORK, ledger_contract(t) or "", LEDGER_START_BLOCK)


# Reference SQL (DuckDB dialect) over the same tables, registered as views by
# their names. Tests compare the Spark jobs with these statements.

STREAM_READ_COUNTS_SQL = """
SELECT stream, count(*) AS entries, count(DISTINCT entry_id) AS distinct_entries,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(*) FILTER (WHERE coalesce(event_data, data, payload) IS NULL) AS no_body
FROM stream_entries GROUP BY stream
"""

NORMALIZE_EVENT_KEYS_SQL = """
SELECT transaction_hash, log_index, term_id AS raw_term_id,
       CASE WHEN starts_with(term_id, '0x') OR starts_with(term_id, '0X') THEN term_id ELSE '0x' || term_id END AS term_id,
       printf('0x%x', block_number) AS block_hex, block_number AS block_back
FROM deposited_events
"""

CAST_AMOUNTS_SQL = """
SELECT transaction_hash, log_index, created_at,
       CASE WHEN regexp_full_match(assets, '[0-9]{1,38}') THEN assets::DECIMAL(38,0) END AS assets,
       CASE WHEN regexp_full_match(assets_after_fees, '[0-9]{1,38}') THEN assets_after_fees::DECIMAL(38,0) END AS assets_after_fees,
       CASE WHEN regexp_full_match(shares, '[0-9]{1,38}') THEN shares::DECIMAL(38,0) END AS shares,
       CASE WHEN regexp_full_match(total_shares, '[0-9]{1,38}') THEN total_shares::DECIMAL(38,0) END AS total_shares,
       (NOT coalesce(regexp_full_match(assets, '[0-9]{1,38}'), false))::INT
     + (NOT coalesce(regexp_full_match(assets_after_fees, '[0-9]{1,38}'), false))::INT
     + (NOT coalesce(regexp_full_match(shares, '[0-9]{1,38}'), false))::INT
     + (NOT coalesce(regexp_full_match(total_shares, '[0-9]{1,38}'), false))::INT AS bad_amounts
FROM deposited_events
"""

GENERIC_EVENT_LOG_SQL = """
SELECT transaction_hash, log_index,
       arg_max(event_name, created_at) AS event_name,
       arg_max(event_data, created_at) AS event_data,
       min(created_at) AS first_seen_at,
       coalesce(json_valid(arg_max(event_data, created_at)), false) AS parsed
FROM generic_events GROUP BY transaction_hash, log_index
"""

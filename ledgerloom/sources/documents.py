"""The document store's view of the stream: nested, append-only records.

The second writer keeps payload field names in camelCase and ids exactly as
delivered, does not deduplicate money events, and keeps one document per raw
atom term id (last arrival wins). Unknown events go to a table per lower-cased
event name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.sources import stream as S

# event types the document writer stores as documents, besides atoms
DOCUMENT_EVENTS = ("Deposited", "Redeemed", "SharePriceChanged", "TripleCreated")


# reasons for which the document writer cannot build a document at all;
# account and amount texts are stored as delivered
UNREADABLE = ("missing_field", "bad_type", "bad_hex")


def event_documents(checked: DataFrame, event_name: str) -> DataFrame:
    """Nested documents of one event type, from validated elements; no deduplication.

    Payload fields keep their names and become typed columns, and the transaction
    information is a struct. Elements with a missing or mistyped field or bad hex are
    dropped, as the writer cannot deserialize them; ids and amounts are kept as delivered.
    """
    el, spec = F.col("element"), S.SPECS[event_name]
    readable = F.col("reason").isNull() | ~F.col("reason").isin(*UNREADABLE)
    fields = [F.try_variant_get(el, f"$.{f}", "int" if f in spec.ints else "string").alias(f) for f in (*spec.strings, *spec.ints)]
    return checked.where((F.col("event_name") == event_name) & readable).select(
        "event_id", "arrived_at", *fields, F.struct(*S.tx_columns(el)).alias("transaction_information")
    )


def document_rows(docs: DataFrame, doc_table: str) -> DataFrame:
    """Flat summary of stored documents: table, transaction, log index, block, raw term id."""
    return docs.select(
        F.lit(doc_table).alias("doc_table"),
        F.col("transaction_information.transaction_hash").alias("transaction_hash"),
        F.col("transaction_information.log_index").alias("log_index"),
        F.col("transaction_information.block_number").alias("block_number"),
        F.col("termId").alias("term_id"),
    )


def generic_documents(els: DataFrame) -> DataFrame:
    """Unknown events as documents in a table named by the lower-cased event name."""
    el = F.col("element")
    g = els.filter(~F.col("event_name").isin(*S.SPECS))
    keys = F.json_object_keys(F.to_json(el))
    fields = F.coalesce(F.size(F.filter(keys, lambda k: k != "transaction_information")), F.lit(0))
    return g.select(
        F.lower("event_name").alias("doc_table"),
        F.try_variant_get(el, "$.transaction_information.transaction_hash", "string").alias("transaction_hash"),
        F.try_variant_get(el, "$.transaction_information.block_number", "bigint").alias("block_number"),
        fields.cast("int").alias("fields"),
        F.to_json(el).alias("payload"),
    )


def atom_documents(els: DataFrame) -> DataFrame:
    """One atom document per raw term id: the latest arrival with UTF-8 data.

    Data that is not unprefixed even-length hex of valid UTF-8 is rejected.
    The creator becomes an account link on its lower-case spelling.
    """
    el = F.col("element")
    a = els.filter(F.col("event_name") == "AtomCreated").select(
        "arrived_at",
        F.try_variant_get(el, "$.termId", "string").alias("term_id"),
        F.try_variant_get(el, "$.atomData", "string").alias("atom_data"),
        F.try_variant_get(el, "$.creator", "string").alias("creator"),
    )
    data, _, _ = C.decode_hex_payload("atom_data")
    a = a.withColumn("data", data).filter(F.col("data").isNotNull() & F.col("term_id").isNotNull())
    latest = a.groupBy("term_id").agg(F.max_by(F.struct("data", "creator"), "arrived_at").alias("d"))
    return latest.select(
        "term_id",
        F.col("d.data").alias("data"),
        F.concat(F.lit("account:"), F.lower("d.creator")).alias("creator_link"),
    )


def account_dimension(atom_docs: DataFrame) -> DataFrame:
    """Distinct creator accounts of the atom documents."""
    return atom_docs.filter(F.col("creator_link").isNotNull()).select("creator_link").distinct()


def atom_count(atom_docs: DataFrame) -> DataFrame:
    """Exactly one row: the number of atom documents (0 when none)."""
    return atom_docs.agg(F.count(F.lit(1)).cast("bigint").alias("atom_count"))

"""Raw stream entries to typed events: parse, explode, flatten, validate, route.

A stream entry carries its body in the first present of ``event_data``,
``data`` and ``payload``. The body is a JSON envelope (``event_name``,
``event_signature_hash``, ``network``, ``event_data``); ``event_data`` is one
payload object or an array of them. Each payload nests
``transaction_information``.

Parsing uses Spark's VARIANT type: ``try_parse_json`` turns bad JSON into null
instead of failing the job, and ``schema_of_variant`` reports the real JSON
type of a field, so a number where text is required is caught (``from_json``
would silently turn it into text). Everything stays a built-in expression.

Validation gives each element of a known event type at most one reason, the
first failing check in this order: ``missing_field``, ``bad_type``,
``bad_hex``, ``bad_account``, ``bad_amount``. Good elements become rows shaped
like the typed log tables (amounts and accounts still as delivered text, the
entry's ``arrived_at`` as ``created_at``), so stream events and stored logs go
through one cleaning path.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C

BODY_FIELDS = ("event_data", "data", "payload")

# destination of each typed event name; any other name is generic
DESTINATIONS = {
    "AtomCreated": "atom",
    "TripleCreated": "triple",
    "Deposited": "deposit",
    "Redeemed": "redeem",
    "SharePriceChanged": "price",
}
GENERIC = "generic"

REASONS = ("missing_field", "bad_type", "bad_hex", "bad_account", "bad_amount")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


@dataclass(frozen=True)
class EventSpec:
    """Required payload fields of one typed event and how each is checked."""

    log_table: str
    strings: tuple[str, ...]
    ints: tuple[str, ...] = ()
    hex_ids: tuple[str, ...] = ()
    accounts: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    columns: dict[str, str] = field(default_factory=dict)  # payload field -> log column


SPECS = {
    "AtomCreated": EventSpec(
        "atom_created_events",
        strings=("termId", "creator", "atomWallet", "atomData"),
        hex_ids=("termId",),
        accounts=("creator",),
        columns={"termId": "term_id", "creator": "creator", "atomWallet": "atom_wallet", "atomData": "atom_data"},
    ),
    "TripleCreated": EventSpec(
        "triple_created_events",
        strings=("termId", "subjectId", "predicateId", "objectId", "creator"),
        hex_ids=("termId", "subjectId", "predicateId", "objectId"),
        accounts=("creator",),
        columns={
            "termId": "term_id",
            "subjectId": "subject_id",
            "predicateId": "predicate_id",
            "objectId": "object_id",
            "creator": "creator",
        },
    ),
    "Deposited": EventSpec(
        "deposited_events",
        strings=("sender", "receiver", "termId", "curveId", "assets", "assetsAfterFees", "shares", "totalShares"),
        ints=("vaultType",),
        hex_ids=("termId",),
        accounts=("sender", "receiver"),
        amounts=("assets", "assetsAfterFees", "shares", "totalShares"),
        columns={
            "sender": "sender",
            "receiver": "receiver",
            "termId": "term_id",
            "curveId": "curve_id",
            "assets": "assets",
            "assetsAfterFees": "assets_after_fees",
            "shares": "shares",
            "totalShares": "total_shares",
            "vaultType": "vault_type",
        },
    ),
    "Redeemed": EventSpec(
        "redeemed_events",
        strings=("sender", "receiver", "termId", "curveId", "assets", "fees", "shares", "totalShares"),
        ints=("vaultType",),
        hex_ids=("termId",),
        accounts=("sender", "receiver"),
        amounts=("assets", "fees", "shares", "totalShares"),
        columns={
            "sender": "sender",
            "receiver": "receiver",
            "termId": "term_id",
            "curveId": "curve_id",
            "assets": "assets",
            "fees": "fees",
            "shares": "shares",
            "totalShares": "total_shares",
            "vaultType": "vault_type",
        },
    ),
    "SharePriceChanged": EventSpec(
        "share_price_changed_events",
        strings=("termId", "curveId", "sharePrice", "totalAssets", "totalShares"),
        ints=("vaultType",),
        hex_ids=("termId",),
        amounts=("sharePrice", "totalAssets", "totalShares"),
        columns={
            "termId": "term_id",
            "curveId": "curve_id",
            "sharePrice": "share_price",
            "totalAssets": "total_assets",
            "totalShares": "total_shares",
            "vaultType": "vault_type",
        },
    ),
}

TX_COLUMNS = [
    "transaction_hash",
    "log_index",
    "address",
    "block_hash",
    "block_number",
    "network",
    "transaction_index",
    "block_timestamp",
]
# transaction fields that every event needs, by JSON type; block_timestamp is optional text
TX_STRINGS = ("transaction_hash", "log_index", "address", "block_hash", "network")
TX_INTS = ("block_number", "transaction_index")


def _jtype(v: Column, path: str) -> Column:
    """JSON type name of a field ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for null), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _present(v: Column, path: str) -> Column:
    t = _jtype(v, path)
    return t.isNotNull() & ~t.isin("NULL", "VOID")


def _path(name: str) -> str:
    return f"$.{name}"


def parse_envelopes(entries: DataFrame) -> DataFrame:
    """One row per entry: the envelope's fields and its payload as a variant.

    ``ok`` is false when the body is not valid JSON or has no text event_name.
    """
    body = F.coalesce(*[F.col(c) for c in BODY_FIELDS])
    v = F.try_parse_json(body)
    parsed = entries.select("stream", "entry_id", "arrived_at", v.alias("_v"), body.alias("_body"))
    ok = F.coalesce(_jtype(F.col("_v"), "$.event_name") == "STRING", F.lit(False))
    return parsed.select(
        "stream",
        "entry_id",
        "arrived_at",
        ok.alias("ok"),
        F.when(ok, F.try_variant_get("_v", "$.event_name", "string")).alias("event_name"),
        F.when(ok, F.try_variant_get("_v", "$.network", "string")).alias("network"),
        F.when(ok, F.try_variant_get("_v", "$.event_signature_hash", "string")).alias("event_signature_hash"),
        F.when(ok, F.try_variant_get("_v", "$.event_data", "variant")).alias("payload"),
        # the payload's own text, keys in delivered order
        F.when(ok, F.get_json_object("_body", "$.event_data")).alias("payload_text"),
    )


def envelope_parse(entries: DataFrame) -> DataFrame:
    """The envelope of every entry, with the payload re-serialised as JSON text."""
    e = parse_envelopes(entries)
    return e.select(
        "stream",
        "entry_id",
        "event_name",
        "network",
        "event_signature_hash",
        "payload_text",
        "ok",
    ).withColumnRenamed("payload_text", "payload_json")


def explode_elements(envelopes: DataFrame) -> DataFrame:
    """One row per payload element of every well-formed envelope.

    An array of n elements gives ids '<entry_id>-<i>'; an object (or any other
    non-array payload) keeps the entry id with index 0; an empty array gives
    nothing.
    """
    e = envelopes.filter("ok")
    is_array = F.coalesce(F.schema_of_variant("payload").startswith("ARRAY"), F.lit(False))
    items = F.when(
        is_array, F.try_variant_get("payload", "$", "array<variant>")
    ).otherwise(F.array(F.col("payload")))
    texts = F.when(is_array, F.from_json("payload_text", "array<string>")).otherwise(F.array(F.col("payload_text")))
    x = e.select(
        "stream",
        "entry_id",
        "arrived_at",
        "event_name",
        "network",
        is_array.alias("_is_array"),
        F.posexplode(F.arrays_zip(items.alias("v"), texts.alias("t"))).alias("element_index", "_el"),
    )
    event_id = F.when(
        F.col("_is_array"), F.concat_ws("-", F.col("entry_id"), F.col("element_index").cast("string"))
    ).otherwise(F.col("entry_id"))
    return x.select(
        "stream",
        "entry_id",
        "arrived_at",
        event_id.alias("event_id"),
        F.col("element_index").cast("int").alias("element_index"),
        "event_name",
        F.col("network").alias("envelope_network"),
        F.col("_el.v").alias("element"),
        F.col("_el.t").alias("element_text"),
    )


def elements(entries: DataFrame) -> DataFrame:
    return explode_elements(parse_envelopes(entries))


def _tx(path: str) -> str:
    return f"$.transaction_information.{path}"


def tx_checks(el: Column) -> dict[str, Column]:
    """Presence, type and hex checks of the transaction information."""
    tx_present = _present(el, "$.transaction_information")
    tx_object = F.coalesce(_jtype(el, "$.transaction_information").startswith("OBJECT"), F.lit(False))
    required = tx_present & _present(el, _tx("transaction_hash")) & _present(el, _tx("log_index")) & _present(
        el, _tx("block_number")
    )
    log_text = F.try_variant_get(el, _tx("log_index"), "string")
    ts_text = F.try_variant_get(el, _tx("block_timestamp"), "string")
    ts_present = _present(el, _tx("block_timestamp"))
    hex_ok = F.coalesce(C.hex_to_long(log_text).isNotNull(), F.lit(False)) & (
        ~ts_present | F.coalesce(C.hex_to_long(ts_text).isNotNull(), F.lit(False))
    )
    return {"present": required, "info_present": tx_present, "object": tx_object, "hex_ok": hex_ok}


def tx_columns(el: Column) -> list[Column]:
    """Typed transaction fields; the payload's network, not the envelope's."""
    return [
        F.try_variant_get(el, _tx("transaction_hash"), "string").alias("transaction_hash"),
        C.hex_to_long(F.try_variant_get(el, _tx("log_index"), "string")).alias("log_index"),
        F.try_variant_get(el, _tx("address"), "string").alias("address"),
        F.try_variant_get(el, _tx("block_hash"), "string").alias("block_hash"),
        F.try_variant_get(el, _tx("block_number"), "bigint").alias("block_number"),
        F.try_variant_get(el, _tx("network"), "string").alias("network"),
        F.try_variant_get(el, _tx("transaction_index"), "bigint").alias("transaction_index"),
        F.timestamp_seconds(C.hex_to_long(F.try_variant_get(el, _tx("block_timestamp"), "string"))).alias(
            "block_timestamp"
        ),
    ]


def tx_info_flatten(els: DataFrame) -> DataFrame:
    """Transaction information of every element, null when not valid."""
    chk = tx_checks(F.col("element"))
    valid = chk["info_present"] & chk["object"] & chk["hex_ok"]
    return els.select(
        "event_id",
        *[F.when(valid, col).alias(name) for col, name in zip(tx_columns(F.col("element")), TX_COLUMNS)],
        valid.alias("valid"),
    ).select(
        "event_id",
        "address",
        "block_hash",
        "block_number",
        "network",
        "transaction_hash",
        "transaction_index",
        "log_index",
        "block_timestamp",
        "valid",
    )


def _all_fields() -> list[str]:
    seen: list[str] = []
    for spec in SPECS.values():
        for f_ in spec.strings + spec.ints:
            if f_ not in seen:
                seen.append(f_)
    return seen


def _typed_fields(v: Column, path: str) -> Column:
    """'<name>:<JSON type>' for each field directly in the object at ``path``; nested fields don't count."""

    def named(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        return F.concat_ws(":", entry["key"], F.when(kind.isin(*INTEGER_TYPES), "INTEGER").otherwise(kind))

    fields = F.map_entries(F.try_variant_get(v, path, "map<string,variant>"))
    return F.coalesce(F.transform(fields, named), F.array().cast("array<string>"))


def _lacks(typed: str, strings: tuple[str, ...], ints: tuple[str, ...]) -> str:
    """Some of the fields doesn't have its type."""
    needed = [f"'{f_}:STRING'" for f_ in strings] + [f"'{f_}:INTEGER'" for f_ in ints]
    return f"size(array_except(array({', '.join(needed)}), {typed})) > 0"


def _mismatch(columns: list[str], pattern: str) -> str:
    """Some of the texts doesn't match."""
    return " OR ".join([f"NOT coalesce({c} RLIKE r'{pattern}', false)" for c in columns] or ["false"])


def _reason(spec: EventSpec) -> str:
    """First failing check of one typed event, as SQL: one long text is planned far sooner than hundreds of columns.

    Reads per-element columns computed once: ``_types`` and ``_tx_types``, the JSON
    types of the element's and its transaction information's own fields, and
    ``_s_<field>`` and ``_tx_<field>``, each field as text.
    """
    needed = [f"_tx_{f_}" for f_ in TX_STRINGS + TX_INTS] + [f"_s_{f_}" for f_ in spec.strings + spec.ints]
    missing = " OR ".join(f"{c} IS NULL" for c in needed)
    timed = "_tx_block_timestamp IS NOT NULL"
    bad_type = " OR ".join(
        [
            _lacks("_types", spec.strings, spec.ints),
            _lacks("_tx_types", TX_STRINGS, TX_INTS),
            f"{timed} AND {_lacks('_tx_types', ('block_timestamp',), ())}",
        ]
    )
    bad_number = " OR ".join([_mismatch(["_tx_log_index"], C.HEX_LONG_PATTERN), f"{timed} AND ({_mismatch(['_tx_block_timestamp'], C.HEX_LONG_PATTERN)})"])
    bad_id = _mismatch([f"_s_{f_}" for f_ in spec.hex_ids], r"^(0[xX])?[0-9a-fA-F]*\z")
    bad_account = _mismatch([f"_s_{f_}" for f_ in spec.accounts], C.ACCOUNT_PATTERN)
    bad_amount = _mismatch([f"_s_{f_}" for f_ in spec.amounts], C.AMOUNT_PATTERN)
    return (
        f"CASE WHEN {missing} THEN 'missing_field' WHEN {bad_type} THEN 'bad_type' WHEN {bad_number} OR {bad_id} THEN 'bad_hex'"
        f" WHEN {bad_account} THEN 'bad_account' WHEN {bad_amount} THEN 'bad_amount' END"
    )


def with_reason(els: DataFrame) -> DataFrame:
    """Adds ``reason``: why a typed element is rejected, null when it is good or generic.

    The types of each element's fields are found once, and its fields are read
    as text by one ``json_tuple`` pass. The generator also keeps the optimizer
    from pushing the checks below it, which would repeat the field extraction
    inside every check.
    """
    el = F.col("element")
    fields = _all_fields()
    types = [_typed_fields(el, "$").alias("_types"), _typed_fields(el, "$.transaction_information").alias("_tx_types")]
    staged = els.select("*", *types, F.to_json(el).alias("_sx_json"))
    staged = staged.select(
        "*",
        F.json_tuple("_sx_json", *fields, "transaction_information").alias(*[f"_s_{f_}" for f_ in fields], "_sx_tx"),
    )
    staged = staged.select("*", F.json_tuple("_sx_tx", *TX_COLUMNS).alias(*[f"_tx_{f_}" for f_ in TX_COLUMNS]))
    reasons = " ".join(f"WHEN '{name}' THEN {_reason(spec)}" for name, spec in SPECS.items())
    helper = [c for c in staged.columns if c.startswith(("_types", "_s_", "_sx_", "_tx_"))]
    return staged.withColumn("reason", F.expr(f"CASE event_name {reasons} END")).drop(*helper)


def destination(event_name: Column) -> Column:
    expr = None
    for name, dest in DESTINATIONS.items():
        expr = F.when(event_name == name, F.lit(dest)) if expr is None else expr.when(event_name == name, F.lit(dest))
    return expr.otherwise(F.lit(GENERIC))


def typed_log_rows(checked: DataFrame, event_name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good elements of one typed event, shaped like its stored log table, plus the columns named in ``keep``."""
    spec = SPECS[event_name]
    el = F.col("element")
    payload = []
    for f_, col in spec.columns.items():
        if f_ in spec.ints:
            payload.append(F.try_variant_get(el, _path(f_), "smallint").alias(col))
        else:
            payload.append(F.try_variant_get(el, _path(f_), "string").alias(col))
    return checked.filter((F.col("event_name") == event_name) & F.col("reason").isNull()).select(
        *tx_columns(el), F.col("arrived_at").alias("created_at"), *payload, *keep
    )


def generic_log_rows(checked: DataFrame) -> DataFrame:
    """Unknown events with usable transaction information, shaped like ``generic_events``."""
    chk = tx_checks(F.col("element"))
    ok = chk["present"] & chk["object"] & chk["hex_ok"]
    payload = F.coalesce(F.col("element_text"), F.to_json(F.col("element")))
    return checked.filter(~F.col("event_name").isin(*SPECS) & ok).select(
        *tx_columns(F.col("element")),
        F.col("arrived_at").alias("created_at"),
        "event_name",
        payload.alias("event_data"),
    )


def bad_json_rows(entries: DataFrame) -> DataFrame:
    """Entries whose body is missing, not JSON, or has no event name."""
    return (
        parse_envelopes(entries)
        .filter(~F.col("ok"))
        .select("stream", "entry_id", F.lit(None).cast("int").alias("element_index"), F.lit("bad_json").alias("reason"))
    )


def quarantine(entries: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """One row per bad entry or rejected typed element, with its reason."""
    if checked is None:
        checked = with_reason(elements(entries))
    bad_elements = checked.filter(F.col("reason").isNotNull()).select(
        "stream", "entry_id", F.col("element_index").cast("int"), "reason"
    )
    return bad_json_rows(entries).unionByName(bad_elements)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

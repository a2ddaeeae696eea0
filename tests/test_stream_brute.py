"""Stream parsing and validation against a plain-Python JSON version, over the dirtiest tables."""

import json
import os
import re

import pandas as pd
import pytest

from frames import assert_same_rows, spark_rows
from ledgerloom.sources import stream as S

HEX = re.compile(r"(0[xX])?[0-9a-fA-F]+")
TERM = re.compile(r"(0[xX])?[0-9a-fA-F]*")
ACC = re.compile(r"(0[xX])?[0-9a-fA-F]{40}")
AMT = re.compile(r"[0-9]{1,38}")


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def hex_ok(v):
    t = text(v)
    return t is not None and HEX.fullmatch(t) is not None and len(re.sub(r"^0[xX]", "", t)) <= 15


def reason(spec, el):
    tx = el.get("transaction_information") if isinstance(el, dict) else None
    fields = el if isinstance(el, dict) else {}
    if not isinstance(tx, dict) or any(tx.get(k) is None for k in ("transaction_hash", "log_index", "block_number")):
        return "missing_field"
    if any(fields.get(f) is None for f in spec.strings + spec.ints):
        return "missing_field"
    if any(not isinstance(fields[f], str) for f in spec.strings):
        return "bad_type"
    if any(not isinstance(fields[f], int) or isinstance(fields[f], bool) for f in spec.ints):
        return "bad_type"
    if not hex_ok(tx.get("log_index")) or (tx.get("block_timestamp") is not None and not hex_ok(tx.get("block_timestamp"))):
        return "bad_hex"
    if any(not TERM.fullmatch(fields[f]) for f in spec.hex_ids):
        return "bad_hex"
    if any(not ACC.fullmatch(fields[f]) for f in spec.accounts):
        return "bad_account"
    if any(not AMT.fullmatch(fields[f]) for f in spec.amounts):
        return "bad_amount"
    return None


def brute(entries: pd.DataFrame):
    quarantine, deposits = [], []
    for r in entries.itertuples():
        body = next((b for b in (r.event_data, r.data, r.payload) if b is not None), None)
        try:
            env = json.loads(body) if body is not None else None
        except ValueError:
            env = None
        if not isinstance(env, dict) or not isinstance(env.get("event_name"), str):
            quarantine.append((r.stream, r.entry_id, None, "bad_json"))
            continue
        name, payload = env["event_name"], env.get("event_data")
        els = list(enumerate(payload)) if isinstance(payload, list) else [(0, payload)]
        for i, el in els:
            if name not in S.SPECS:
                continue
            why = reason(S.SPECS[name], el)
            if why:
                quarantine.append((r.stream, r.entry_id, i, why))
            elif name == "Deposited":
                tx = el["transaction_information"]
                deposits.append((tx["transaction_hash"], int(re.sub(r"^0[xX]", "", text(tx["log_index"])), 16), el["termId"], el["assets"]))
    return quarantine, deposits


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_and_typed_rows(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, folder, "stream_entries.parquet")
    entries = spark.read.parquet(path)
    want_q, want_d = brute(pd.read_parquet(path))
    _, got_q = spark_rows(S.quarantine(entries))
    assert_same_rows(got_q, want_q)
    dep = S.typed_log_rows(S.with_reason(S.elements(entries)), "Deposited").select("transaction_hash", "log_index", "term_id", "assets")
    _, got_d = spark_rows(dep)
    assert_same_rows(got_d, want_d)

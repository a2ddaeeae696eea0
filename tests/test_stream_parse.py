"""Envelope parsing, element ids, transaction info and quarantine reasons on made-up entries."""

import datetime as dt
import json

from ledgerloom.sources import stream as S

ENTRY = "stream string, entry_id string, arrived_at timestamp, event_data string, data string, payload string"
ACC = "0x" + "ab" * 20  # made-up account


def tx(log_index="0x21", ts="0x6a4328f0"):
    return {"address": "0xc", "block_hash": "0xbh", "block_number": 21000001, "block_timestamp": ts,
            "log_index": log_index, "network": "ledgernet", "transaction_hash": "0xtx", "transaction_index": 4}


def dep(**over):
    d = {"sender": ACC, "receiver": ACC, "termId": "abcd", "curveId": "1", "assets": "10", "assetsAfterFees": "9",
         "shares": "10", "totalShares": "10", "vaultType": 1, "transaction_information": tx()}
    d.update(over)
    return d


def env(name, data):
    return json.dumps({"event_name": name, "event_signature_hash": "0xsig", "network": "ledgernet", "event_data": data})


def entries(spark, bodies):
    t = dt.datetime(2026, 6, 30)
    rows = [("evt", f"{i}-0", t, b, None, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, ENTRY)


def test_body_fallback_and_broken_json(spark):
    t = dt.datetime(2026, 6, 30)
    df = spark.createDataFrame(
        [("s", "1-0", t, None, None, env("Deposited", dep())), ("s", "2-0", t, "{broken", None, None), ("s", "3-0", t, None, None, None)],
        ENTRY,
    )
    rows = {r.entry_id: r for r in S.envelope_parse(df).collect()}
    assert rows["1-0"].ok and rows["1-0"].event_name == "Deposited"
    assert not rows["2-0"].ok and rows["2-0"].payload_json is None
    assert not rows["3-0"].ok


def test_arrays_objects_and_empty_arrays(spark):
    df = entries(spark, [env("Deposited", [dep(), dep()]), env("Deposited", dep()), env("Deposited", [])])
    els = S.elements(df).select("event_id", "element_index").collect()
    assert sorted((r.event_id, r.element_index) for r in els) == [("0-0-0", 0), ("0-0-1", 1), ("1-0", 0)]


def test_tx_info_parses_hex_without_prefix(spark):
    df = entries(spark, [env("Deposited", dep(transaction_information=tx(log_index="33", ts=None))), env("Deposited", dep(transaction_information=tx(log_index="zz")))])
    rows = sorted(S.tx_info_flatten(S.elements(df)).collect(), key=lambda r: r.event_id)
    assert rows[0].log_index == 51 and rows[0].block_timestamp is None and rows[0].valid
    assert not rows[1].valid and rows[1].log_index is None


def test_quarantine_reasons_in_order(spark):
    bodies = [
        env("Deposited", dep()),                                   # good
        env("Deposited", {k: v for k, v in dep().items() if k != "shares"}),  # missing_field
        env("Deposited", dep(assets=10)),                          # bad_type: number where text is required
        env("Deposited", dep(termId="xyz")),                       # bad_hex
        env("Deposited", dep(receiver="0x1234")),                  # bad_account
        env("Deposited", dep(assets="1e21")),                      # bad_amount
        env("Deposited", dep(assets=10, receiver="0x1")),          # bad_type comes before bad_account
        env("deposited", {"anything": 1}),                         # unknown name: never quarantined
        "not json",
    ]
    q = S.quarantine(entries(spark, bodies)).collect()
    got = sorted((r.entry_id, r.reason) for r in q)
    assert got == [("1-0", "missing_field"), ("2-0", "bad_type"), ("3-0", "bad_hex"), ("4-0", "bad_account"),
                   ("5-0", "bad_amount"), ("6-0", "bad_type"), ("8-0", "bad_json")]
    typed = S.typed_log_rows(S.with_reason(S.elements(entries(spark, bodies))), "Deposited").collect()
    assert len(typed) == 1 and typed[0].log_index == 33 and typed[0].assets == "10"


def test_routing_is_case_sensitive(spark):
    df = entries(spark, [env("Deposited", dep()), env("deposited", dep()), env("SharePriceChanged", {"x": 1})])
    els = S.elements(df)
    dest = sorted(r.d for r in els.select(S.destination(els.event_name).alias("d")).collect())
    assert dest == ["deposit", "generic", "price"]


def test_transaction_fields_are_all_checked(spark):
    def changed(**over):
        return {**tx(), **over}

    def without(name):
        return {k: v for k, v in tx().items() if k != name}

    cases = [
        (dep(transaction_information=changed(log_index=33)), "bad_type"),
        (dep(transaction_information=changed(block_number="x1")), "bad_type"),
        (dep(transaction_information=changed(block_timestamp=1700000000)), "bad_type"),
        (dep(transaction_information="0xtx"), "missing_field"),
        (dep(transaction_information=without("block_hash")), "missing_field"),
        (dep(transaction_information=changed(network=None)), "missing_field"),
        (dep(transaction_information=without("block_timestamp")), None),
        (dep(assets=10, extra={"assets": "10", "a": 1}), "bad_type"),  # only the event's own field counts
        (dep(termId="abcd\n"), "bad_hex"),
    ]
    checked = S.with_reason(S.elements(entries(spark, [env("Deposited", body) for body, _ in cases])))
    got = {int(r.entry_id.split("-")[0]): r.reason for r in checked.select("entry_id", "reason").collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]

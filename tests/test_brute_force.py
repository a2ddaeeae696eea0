"""Ledger jobs against plain-Python versions of the same rules over the sf0.01 tables."""

import os

import pandas as pd
import pytest

from brute import positions, predicate_objects, triple_vaults, triples, vaults
from frames import assert_same_rows, spark_rows
from ledgerloom.plans.ledger import LedgerModel


@pytest.fixture(scope="module")
def raw(sf_dir):
    return {t: pd.read_parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in (
        "deposited_events", "redeemed_events", "share_price_changed_events", "triple_created_events")}


@pytest.fixture(scope="module")
def model(spark, sf_dir):
    return LedgerModel.read(spark, sf_dir)


def as_rows(d: dict, key_cols: list[str], cols: list[str]) -> list[tuple]:
    return [tuple(k if isinstance(k, tuple) else (k,)) + tuple(v[c] for c in cols[len(key_cols):]) for k, v in d.items()]


def test_position(model, raw):
    cols, got = spark_rows(model.position)
    want = positions(raw["deposited_events"], raw["redeemed_events"])
    assert_same_rows(got, as_rows(want, cols[:3], cols))


def test_vault(model, raw):
    cols, got = spark_rows(model.vault)
    want = vaults(raw["deposited_events"], raw["redeemed_events"], raw["share_price_changed_events"])
    assert_same_rows(got, as_rows(want, cols[:2], cols))


def test_triple_vault_and_pairs(model, raw):
    tr = triples(raw["triple_created_events"])
    vs = vaults(raw["deposited_events"], raw["redeemed_events"], raw["share_price_changed_events"])
    tv = triple_vaults(tr, vs)
    cols, got = spark_rows(model.triple_vault)
    assert_same_rows(got, as_rows(tv, cols[:3], cols))
    cols, got = spark_rows(model.predicate_object)
    assert_same_rows(got, as_rows(predicate_objects(tr, tv), cols[:2], cols))


def test_term_registry_holdings_and_both_sides(spark, sf_dir, model, raw):
    from brute import atoms, both_sides, holdings, term_registry
    from ledgerloom.operators import rollups, serving

    tr = triples(raw["triple_created_events"])
    vs = vaults(raw["deposited_events"], raw["redeemed_events"], raw["share_price_changed_events"])
    atom_ids = atoms(pd.read_parquet(os.path.join(sf_dir, "atom_created_events.parquet")))
    cols, got = spark_rows(model.term)
    assert_same_rows(got, as_rows(term_registry(atom_ids, tr, vs), cols[:1], cols))
    cols, got = spark_rows(serving.account_holdings_value(model.position, model.vault))
    pos = positions(raw["deposited_events"], raw["redeemed_events"])
    assert_same_rows(got, as_rows(holdings(pos, vs), cols[:1], cols))
    cols, got = spark_rows(rollups.triple_vault_both_sides(model.triple, model.vault))
    assert_same_rows(got, as_rows(both_sides(tr, vs), cols[:3], cols))


def test_position_and_vault_diffs(spark, sf_dir, raw):
    from brute import diff
    from ledgerloom.operators import reconcile
    from ledgerloom.sources.logs import LedgerLogs

    logs = LedgerLogs.read(spark, sf_dir)
    live, snap = reconcile.live_model(logs), reconcile.snapshot_model(logs)
    d, r, p = raw["deposited_events"], raw["redeemed_events"], raw["share_price_changed_events"]
    want = diff(positions(d, r), positions(d, r, "sender"), [
        ("shares", "shares"), ("total_deposit_assets_after_total_fees", "deposits"), ("total_redeem_assets_for_receiver", "redeems")])
    cols, got = spark_rows(reconcile.diff_position(live, snap))
    assert_same_rows(got, as_rows(want, cols[:3], cols))
    m = [(c, c) for c in ("total_shares", "total_assets", "market_cap", "position_count")]
    want = diff(vaults(d, r, p), vaults(d, r, p, "sender", stubs=False), m)
    cols, got = spark_rows(reconcile.diff_vault(live, snap))
    assert_same_rows(got, as_rows(want, cols[:2], cols))

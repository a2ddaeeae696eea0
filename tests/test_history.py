"""Balance breaks, vault history, claim support and corrections against plain versions of their rules."""

import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from brute import acc, amounts_ok, latest, positions, term, triples, vaults
from builders import ALICE, BOB, DEPOSIT, PRICE, REDEEM, deposit, price, redeem
from frames import assert_same_rows, spark_rows
from ledgerloom.functions.keccak import checksum_hex40
from ledgerloom.operators import corrections, history
from ledgerloom.plans import ledger_jobs
from ledgerloom.sources.logs import clean_deposits, clean_prices, clean_redeems

DAY = history.PERIOD_BLOCKS
MONEY = {"deposited_events": "assets_after_fees", "redeemed_events": "fees"}


@pytest.fixture(scope="module")
def raw(sf_dir):
    names = ("deposited_events", "redeemed_events", "share_price_changed_events", "triple_created_events")
    return {t: pd.read_parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in names}


def test_balance_breaks_over_days(spark, sf_dir, raw):
    holders = defaultdict(list)
    for kind, name in enumerate(MONEY):
        for _, r in latest(raw[name]).iterrows():
            if amounts_ok(r, ["assets", MONEY[name], "shares", "total_shares"]) and acc(r.sender) and acc(r.receiver):
                who = acc(r.sender if kind else r.receiver)
                event = (r.block_number, r.log_index, kind, r.transaction_hash, -int(r.shares) if kind else int(r.shares), int(r.total_shares))
                holders[who, term(r.term_id), r.curve_id].append(event)
    want = []
    for (who, t, curve), events in holders.items():
        balance = 0
        for block, log_index, kind, tx, change, total in sorted(events):
            if balance + change != total:
                want.append((checksum_hex40([who])[0], t, curve, ("Deposited", "Redeemed")[kind], tx, log_index, block, balance + change, total))
            balance = total
    _, got = spark_rows(ledger_jobs.balance_breaks(spark, sf_dir))
    assert want
    assert_same_rows(got, want)


def test_one_missing_event_gives_one_break(spark):
    # each deposit adds 10 shares; the one that led to 30 is missing, and the next is a day later
    rows = [deposit("0xd1", 1000, 10), deposit("0xd2", 1001, 20), deposit("0xd4", 1000 + DAY, 40), deposit("0xd5", 1001 + 3 * DAY, 50)]
    got = history.balance_breaks(clean_deposits(spark.createDataFrame(rows, DEPOSIT)), clean_redeems(spark.createDataFrame([], REDEEM))).collect()
    assert [(r.transaction_hash, r.expected_shares, r.reported_shares) for r in got] == [("0xd4", 30, 40)]


def test_vault_history_carries_state_forward(spark):
    deposits = [deposit("0xd1", 1000, 10), deposit("0xd2", 1000 + DAY, 10, receiver=BOB), deposit("0xd3", 1001 + DAY, 20)]
    redeems = [redeem("0xr1", 1000 + 3 * DAY, 0)]
    prices = [price("0xp1", 1002 + DAY, share_price=str(3 * 10**18)), price("0xp2", 1001 + DAY, share_price=str(2 * 10**18))]
    rows = history.vault_history(
        clean_prices(spark.createDataFrame(prices, PRICE)),
        clean_deposits(spark.createDataFrame(deposits, DEPOSIT)),
        clean_redeems(spark.createDataFrame(redeems, REDEEM)),
    ).orderBy("period_start_block")
    got = [(r.period_start_block, r.deposited, r.redeemed, r.low_price, r.high_price, r.market_cap, r.holders) for r in rows.collect()]
    three, two = Decimal(3 * 10**18), Decimal(2 * 10**18)
    assert got == [(0, 90, 0, None, None, None, 1), (DAY, 180, 0, two, three, 3000, 2), (3 * DAY, 0, 50, None, None, 3000, 1)]


def test_vault_history_ends_in_the_current_state(spark, sf_dir, raw):
    rows = [r.asDict() for r in ledger_jobs.vault_history(spark, sf_dir).collect()]
    last = {(r["term_id"], r["curve_id"]): r for r in sorted(rows, key=lambda r: r["period_start_block"])}
    state = vaults(raw["deposited_events"], raw["redeemed_events"], raw["share_price_changed_events"])
    priced = {k: v for k, v in state.items() if v["last_price_event_block"] is not None}
    assert priced
    for k, v in priced.items():
        assert (last[k]["market_cap"], last[k]["total_assets"], last[k]["holders"]) == (v["market_cap"], v["total_assets"], v["position_count"])
    flows = sum(p["total_deposit_assets_after_total_fees"] for p in positions(raw["deposited_events"], raw["redeemed_events"]).values())
    assert sum(int(r["deposited"]) for r in rows) == flows


def test_claim_support(spark, sf_dir, raw):
    held = defaultdict(set)
    for (who, t, curve), p in positions(raw["deposited_events"], raw["redeemed_events"]).items():
        if p["shares"] > 0:
            held[t, curve].add(who)
    sides = defaultdict(lambda: (0, set()))
    for (t, curve), v in vaults(raw["deposited_events"], raw["redeemed_events"], raw["share_price_changed_events"]).items():
        cap, who = sides[t, v["vault_type"]]
        sides[t, v["vault_type"]] = (cap + v["market_cap"], who | held[t, curve])
    want = []
    for t, r in triples(raw["triple_created_events"]).items():
        (pro, pros), (con, cons) = sides[t, "Triple"], sides[r["counter"], "CounterTriple"]
        want.append((t, r["counter"], pro, con, len(pros), len(cons), len(pros & cons), pro / (pro + con) if pro + con else None))
    _, got = spark_rows(ledger_jobs.claim_support(spark, sf_dir))
    assert_same_rows(got, want)


def test_corrections_report_changed_content_once(spark):
    log = spark.createDataFrame(
        [
            deposit("0xd1", 1000, 10),
            deposit("0xd2", 1001, 10),
            deposit("0xd3", 1002, 10, receiver="0x12"),  # not an account
            deposit("0xd4", 1003, 10, arrival=500),
        ],
        DEPOSIT,
    )
    deliveries = [
        (*deposit("0xd1", 1000, 10, receiver=ALICE.upper().replace("0X", ""), term="01", arrival=60), "1-0"),  # other spelling only
        (*deposit("0xd2", 1001, 99, arrival=60), "1-0"),
        (*deposit("0xd2", 1001, 30, receiver=BOB, arrival=60), "2-0"),  # same arrival, greater entry id
        (*deposit("0xd3", 1002, 10, arrival=60), "1-0"),
        (*deposit("0xd4", 1003, 77, arrival=60), "1-0"),  # older than the stored delivery
        (*deposit("0xd5", 1004, 10, arrival=60), "1-0"),  # new event
    ]
    batch = spark.createDataFrame(deliveries, DEPOSIT + ", entry_id string")
    once = corrections.merged(log, batch)
    rows = {r.transaction_hash: r for r in once.collect()}
    assert {t: r.total_shares for t, r in rows.items()} == {"0xd1": "10", "0xd2": "30", "0xd3": "10", "0xd4": "10", "0xd5": "10"}
    assert (rows["0xd2"].created_at - rows["0xd2"].first_seen_at).seconds == 60
    got = {r.transaction_hash: (r.old_total_shares, r.new_total_shares, r.old_receiver is None, r.moved) for r in corrections.changes(once, "Deposited", "assets_after_fees").collect()}
    assert got == {"0xd2": (10, 30, False, True), "0xd3": (10, 10, True, True)}
    again = corrections.merged(once, batch)
    assert corrections.changes(again, "Deposited", "assets_after_fees").count() == 0
    assert {r.transaction_hash: r.first_seen_at for r in again.collect()} == {t: r.first_seen_at for t, r in rows.items()}

"""Position, vault and rollup semantics on small hand-built logs, checked against brute force."""

from decimal import Decimal

from builders import ALICE, ATOM, BOB, DEPOSIT, PRICE, REDEEM, TRIPLE, atom, deposit, price, redeem, triple
from ledgerloom.functions.keccak import checksum_hex40
from ledgerloom.operators import reconcile, serving, state
from ledgerloom.plans.ledger import LedgerModel
from ledgerloom.sources.logs import LedgerLogs

ALICE_CS = checksum_hex40([ALICE[2:]])[0]


def logs(spark, deposits=(), redeems=(), prices=(), atoms=(), triples=()):
    return LedgerLogs.from_raw(
        spark.createDataFrame(list(atoms), ATOM),
        spark.createDataFrame(list(triples), TRIPLE),
        spark.createDataFrame(list(deposits), DEPOSIT),
        spark.createDataFrame(list(redeems), REDEEM),
        spark.createDataFrame(list(prices), PRICE),
    )


def shares_of(spark, **kw):
    lg = logs(spark, **kw)
    return {(r.account_id, r.term_id, r.curve_id): r.shares for r in state.position(lg.deposits, lg.redeems).collect()}


def test_newest_event_sets_balance_not_arrival(spark):
    # D1000(5000), R1005(3000), D1003(9000) in arrival order gives 3000
    got = shares_of(spark, deposits=[deposit("0xd1", 1000, 5000), deposit("0xd2", 1003, 9000, arrival=99)], redeems=[redeem("0xr1", 1005, 3000)])
    assert got == {(ALICE_CS, "0x01", "1"): Decimal(3000)}
    # R1000(7000), D1005(9000) gives 9000
    got = shares_of(spark, deposits=[deposit("0xd1", 1005, 9000)], redeems=[redeem("0xr1", 1000, 7000)])
    assert got == {(ALICE_CS, "0x01", "1"): Decimal(9000)}


def test_redeem_wins_exact_tie(spark):
    got = shares_of(spark, deposits=[deposit("0xd1", 1000, 5000, log_index=3)], redeems=[redeem("0xr1", 1000, 0, log_index=3)])
    assert got == {(ALICE_CS, "0x01", "1"): Decimal(0)}


def test_flows_count_each_event_once_latest_delivery(spark):
    deps = [
        deposit("0xd1", 1000, 100, after_fees="90"),
        deposit("0xd1", 1000, 100, after_fees="90"),  # exact copy
        deposit("0xd2", 1001, 200, after_fees="10"),
        deposit("0xd2", 1001, 200, after_fees="20", arrival=50),  # later, corrected delivery
        deposit("0xd3", 1002, 300, after_fees="-5"),  # not a plain amount: dropped
        deposit("0xd4", 1003, 300, receiver="0x1234"),  # bad account: dropped
    ]
    lg = logs(spark, deposits=deps, redeems=[redeem("0xr1", 1004, 150, assets="40"), redeem("0xr2", 900, 10, assets="2")])
    rows = state.position(lg.deposits, lg.redeems).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.total_deposit_assets_after_total_fees == 110
    assert r.total_redeem_assets_for_receiver == 42
    assert (r.last_deposit_block, r.last_redeem_block, r.last_shares_event_block) == (1001, 1004, 1004)
    assert r.shares == 150


def test_account_case_groups_and_redeem_only_position_stays(spark):
    upper = "0x" + ALICE[2:].upper()
    lg = logs(
        spark,
        deposits=[deposit("0xd1", 1000, 10), deposit("0xd2", 1001, 20, receiver=upper)],
        redeems=[redeem("0xr1", 1002, 0, receiver=BOB)],
    )
    rows = {r.account_id: r for r in state.position(lg.deposits, lg.redeems).collect()}
    assert set(rows) == {ALICE_CS, checksum_hex40([BOB[2:]])[0]}
    assert rows[ALICE_CS].shares == 20
    bob = rows[checksum_hex40([BOB[2:]])[0]]
    assert bob.created_at is None and bob.total_deposit_assets_after_total_fees == 0


def test_vault_stubs_market_cap_and_counts(spark):
    lg = logs(
        spark,
        deposits=[deposit("0xd1", 1000, 10, term="02", vault_type=1), deposit("0xd2", 1001, 0, term="0x01")],
        prices=[
            price("0xp1", 1000, share_price=str(5 * 10**17), total_shares="1"),
            price("0xp2", 999, share_price=str(10**18), total_shares="7"),
        ],
    )
    m = LedgerModel(lg)
    v = {(r.term_id, r.curve_id): r for r in m.vault.collect()}
    assert v[("0x01", "1")].market_cap == 1  # 1 * 0.5 rounds half up
    assert v[("0x01", "1")].position_count == 0  # the only holder is at zero
    stub = v[("0x02", "1")]
    assert (stub.market_cap, stub.vault_type, stub.position_count, stub.last_price_event_block) == (0, "Triple", 1, None)
    snap = LedgerModel(lg, redeem_account="sender", include_unpriced=False)
    diff = {r.term_id: r.diff_type for r in reconcile.diff_vault(m, snap).collect()}
    assert diff == {"0x02": "MISSING_IN_SNAPSHOT"}


def test_triple_rollups_against_brute_force(spark):
    t1, t2 = "0x" + "11" * 32, "0x" + "22" * 32
    lg0 = logs(spark, triples=[triple("0xt1", 1000, t1, "0xs", "0xp", "0xo"), triple("0xt2", 1000, t2, "0xs", "0xp", "0xo", log_index=1)])
    counters = {r.term_id: r.counter_term_id for r in state.triple_state(lg0.triples).collect()}
    lg = logs(
        spark,
        triples=[triple("0xt1", 1000, t1, "0xs", "0xp", "0xo"), triple("0xt2", 1000, t2, "0xs", "0xp", "0xo", log_index=1)],
        atoms=[atom("0xa1", 999, "0xs", "6869"), atom("0xa2", 999, "0xo", "ff")],
        prices=[
            price("0xp1", 1001, term=t1, vault_type=1, total_shares=str(2 * 10**18), total_assets="5"),
            price("0xp2", 1002, term=counters[t1], vault_type=2, total_shares=str(10**18), total_assets="7"),
            price("0xp3", 1003, term=t2, vault_type=0, total_shares=str(10**18), total_assets="9"),  # wrong type: matches no side
        ],
        deposits=[deposit("0xd1", 1001, 5, term=t1, vault_type=1), deposit("0xd2", 1002, 5, term=counters[t1], receiver=BOB, vault_type=2)],
    )
    m = LedgerModel(lg)
    tv = {r.term_id: r for r in m.triple_vault.collect()}
    assert set(tv) == {t1}
    assert (tv[t1].total_assets, tv[t1].position_count, tv[t1].market_cap, tv[t1].block_number) == (12, 2, 3 * 10**18, 1002)
    po = m.predicate_object.collect()
    assert [(r.predicate_id, r.object_id, r.triple_count, r.total_position_count, r.total_market_cap) for r in po] == [
        ("0xp", "0xo", 2, 2, 3 * 10**18)
    ]
    both = m.table("triple_vault")  # pro and counter vault exist on curve 1 only for t1
    assert both.count() == 1
    terms = {r.id: r.type for r in m.term.collect()}
    assert terms["0xs"] == "Atom" and terms[t1] == "Triple" and terms[counters[t1]] == "Triple"
    look = {r.term_id: (r.subject_data, r.object_data) for r in serving.triple_lookup(m.triple, m.atom).collect()}
    assert look[t1] == ("hi", None)

"""Small typed-log tables built by tests. All hashes, accounts and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

COMMON = (
    "transaction_hash string, log_index bigint, address string, block_hash string, block_number bigint, "
    "network string, transaction_index bigint, block_timestamp timestamp, created_at timestamp"
)
DEPOSIT = COMMON + (
    ", sender string, receiver string, term_id string, curve_id string, assets string, assets_after_fees string,"
    " shares string, total_shares string, vault_type smallint"
)
REDEEM = COMMON + (
    ", sender string, receiver string, term_id string, curve_id string, assets string, fees string,"
    " shares string, total_shares string, vault_type smallint"
)
PRICE = COMMON + ", term_id string, curve_id string, share_price string, total_assets string, total_shares string, vault_type smallint"
ATOM = COMMON + ", term_id string, creator string, atom_wallet string, atom_data string"
TRIPLE = COMMON + ", term_id string, subject_id string, predicate_id string, object_id string, creator string"

CONTRACT = "0x" + "c0" * 20
ALICE = "0x" + "a1" * 20
BOB = "0x" + "b2" * 20
T0 = dt.datetime(2026, 6, 1)


def ts(block: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=12 * (block - 1000))


def common(tx: str, block: int, log_index: int, arrival: int = 0, block_time=True) -> tuple:
    return (tx, log_index, CONTRACT, "0xbh", block, "ledgernet", 0, ts(block) if block_time else None, ts(block) + dt.timedelta(seconds=arrival))


def deposit(tx, block, total, *, log_index=0, receiver=ALICE, sender=None, term="0x01", curve="1", assets="100", after_fees="90", vault_type=0, arrival=0):
    return common(tx, block, log_index, arrival) + (sender or receiver, receiver, term, curve, assets, after_fees, "10", str(total), vault_type)


def redeem(tx, block, total, *, log_index=0, receiver=ALICE, sender=None, term="0x01", curve="1", assets="50", vault_type=0, arrival=0):
    return common(tx, block, log_index, arrival) + (sender or receiver, receiver, term, curve, assets, "1", "5", str(total), vault_type)


def price(tx, block, *, term="0x01", curve="1", share_price=str(10**18), total_assets="1000", total_shares="1000", vault_type=0, log_index=0, arrival=0):
    return common(tx, block, log_index, arrival) + (term, curve, share_price, total_assets, total_shares, vault_type)


def atom(tx, block, term, data_hex="", creator=ALICE, log_index=0, arrival=0):
    return common(tx, block, log_index, arrival) + (term, creator, "0xwallet", data_hex)


def triple(tx, block, term, s, p, o, creator=ALICE, log_index=0, arrival=0):
    return common(tx, block, log_index, arrival) + (term, s, p, o, creator)

"""Hashes, checksums, hex parsing and exact money arithmetic."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.functions import keccak


def test_permutation_matches_sha3():
    rng = random.Random(7)
    msgs = [b"", b"abc"] + [bytes(rng.getrandbits(8) for _ in range(n)) for n in (1, 135, 136, 137, 272, 500)]
    assert keccak.sha3_256_many(msgs) == [hashlib.sha3_256(m).digest() for m in msgs]


def test_keccak_known_vector():
    assert keccak.keccak256_many([b""])[0].hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"


def test_checksum_vectors():
    # published EIP-55 examples
    expected = [
        "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed",
        "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
        "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB",
        "0xD1220A0cf47c7B9Be7A2E6BA89F429762e7b9aDb",
    ]
    assert keccak.checksum_hex40([e[2:].lower() for e in expected]) == expected


def test_account_spellings_share_one_form(spark):
    df = spark.createDataFrame(
        [("0x5aaeb6053f3e94c9b9a09f33669435e7ef1beaed",), ("5AAEB6053F3E94C9B9A09F33669435E7EF1BEAED",),
         ("0X5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed",), ("0x5aaeb6053f3e94c9b9a09f33669435e7ef1bea",),
         ("0xzzaeb6053f3e94c9b9a09f33669435e7ef1beaed",), (None,)],
        "a string",
    )
    out = df.select(F.when(C.account_valid("a"), C.checksum(C.account_key("a"))).alias("c")).collect()
    assert [r.c for r in out] == ["0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed"] * 3 + [None, None, None]


def test_counter_term_rule(spark):
    salt = keccak.keccak256_many([b"COUNTER_SALT"])[0]
    term = "0x" + "ab" * 32
    want = "0x" + keccak.keccak256_many([salt + bytes.fromhex("ab" * 32)])[0].hex()
    df = spark.createDataFrame([(term,), ("0xabc",), ("0XAB",)], "t string")
    got = [r.c for r in df.select(C.counter_term("t").alias("c")).collect()]
    assert got[0] == want
    assert got[1] is None
    assert got[2] == "0x" + keccak.keccak256_many([salt + b"\xab"])[0].hex()


def test_hex_and_terms(spark):
    df = spark.createDataFrame([("33", "abc"), ("0x1f4", "0XAB"), ("1z", ""), ("", "0xab")], "h string, t string")
    rows = df.select(C.hex_to_long("h").alias("n"), C.normalize_term("t").alias("t")).collect()
    assert [r.n for r in rows] == [51, 500, None, None]
    assert [r.t for r in rows] == ["0xabc", "0XAB", "0x", "0xab"]


def test_amount_text(spark):
    vals = ["1000", "0007", " 1000", "12.5", "1e21", "-5", "9" * 38, "9" * 39, "", "1,000", None]
    df = spark.createDataFrame([(v,) for v in vals], "a string")
    got = [r.x for r in df.select(C.amount("a").alias("x")).collect()]
    assert [None if g is None else int(g) for g in got] == [1000, 7, None, None, None, None, int("9" * 38), None, None, None, None]


def test_market_cap_exact(spark):
    w = 10**18
    rng = random.Random(3)
    pairs = [(1, 5 * 10**17), (1, 5 * 10**17 - 1), (2 * w, w), (w - 1, w - 1), (10**20 - 1, 10**20 - 1)]
    pairs += [(rng.randrange(10**rng.randint(1, 28)), rng.randrange(10**rng.randint(1, 28))) for _ in range(200)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string")
    got = df.select(C.mul_div_wei(C.amount("a"), C.amount("b")).alias("m")).collect()
    for (a, b), r in zip(pairs, got):
        assert int(r.m) == (a * b + w // 2) // w
    assert [int(r.m) for r in got[:3]] == [1, 0, 2 * w]


def test_atom_payload_decoding(spark):
    df = spark.createDataFrame([("68656c6c6f",), ("ff00",), ("",), ("abc",), ("0x68",), ("zz",)], "h string")
    d, raw, ok = C.decode_hex_payload("h")
    rows = df.select(d.alias("d"), raw.alias("r"), ok.alias("ok")).collect()
    assert [(r.d, None if r.r is None else bytes(r.r), r.ok) for r in rows] == [
        ("hello", None, True), (None, b"\xff\x00", True), ("", None, True),
        (None, None, False), (None, None, False), (None, None, False),
    ]


def test_hex_numbers_may_be_padded(spark):
    texts = ["0x0000000000000021", "0" * 62 + "21", "0x7fffffffffffffff", "0x8000000000000000", "0x0", "33", "0x", "2g", "21\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.n for r in df.select(C.hex_to_long("t").alias("n")).collect()] == [33, 33, 2**63 - 1, None, 0, 51, None, None, None, None]


def test_a_final_line_break_is_not_part_of_any_value(spark):
    df = spark.createDataFrame([("1000\n", "0x" + "ab" * 20 + "\n", "abab\n")], "amount string, account string, payload string")
    row = df.select(C.amount("amount").alias("a"), C.account_valid("account").alias("b"), C.valid_utf8_hex("payload").alias("c")).first()
    assert (row.a, row.b, row.c) == (None, False, False)

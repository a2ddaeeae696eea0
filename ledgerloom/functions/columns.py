"""Column expressions shared by every job: ids, accounts, amounts, hex, money.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. The only Python is the two Arrow-batched hash UDFs at the end.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerloom.functions import keccak

# The two hash UDFs below are shipped to Python workers by value, with the
# Keccak code they call, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(keccak)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# \z and not $, which would let a final line break pass
AMOUNT_PATTERN = r"^[0-9]{1,38}\z"
ACCOUNT_PATTERN = r"^(0[xX])?[0-9a-fA-F]{40}\z"
HEX_PATTERN = r"^(0[xX])?[0-9a-fA-F]+\z"
# hex digits that fit a long: at most 16 without leading zeros, the first of 16 below 8
HEX_LONG_PATTERN = r"^(0[xX])?(?=[0-9a-fA-F])0*[0-7]?[0-9a-fA-F]{0,15}\z"
AMOUNT_TYPE = "decimal(38,0)"
_EVEN_HEX = re.compile(r"(?:[0-9a-fA-F]{2})*")
WEI = 10**18  # one whole token or share in 1e-18 units

# vault_type codes and their labels: 0 atom, 1 triple, 2 counter triple
VAULT_TYPE_LABELS = {0: "Atom", 1: "Triple", 2: "CounterTriple"}


def zero_amount() -> Column:
    return F.lit(0).cast(AMOUNT_TYPE)


def zero_long() -> Column:
    return F.lit(0).cast("bigint")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_term(c: str | Column) -> Column:
    """'0x' + id unless it already starts with '0x' or '0X'; case is kept."""
    c = col_of(c)
    return F.when(c.startswith("0x") | c.startswith("0X"), c).otherwise(F.concat(F.lit("0x"), c))


def term_digits(c: str | Column) -> Column:
    """Hex digits of a normalised term id (the prefix removed)."""
    return F.substring(col_of(c), 3, 1 << 30)


def account_valid(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(ACCOUNT_PATTERN), F.lit(False))


def account_key(c: str | Column) -> Column:
    """Lower-case 40 hex digits of a valid account, null otherwise.

    Spellings that differ only in case share this key; the EIP-55 form is
    applied to outputs with :func:`checksum`.
    """
    c = col_of(c)
    return F.when(account_valid(c), F.lower(F.substring(c, -40, 40)))


def amount(c: str | Column) -> Column:
    """Exact integer of 1 to 38 ASCII digits, else null (no sign, no trimming)."""
    c = col_of(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.cast(AMOUNT_TYPE))


def amount_valid(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(AMOUNT_PATTERN), F.lit(False))


def vault_type_label(c: str | Column) -> Column:
    c = col_of(c)
    expr = None
    for code, label in VAULT_TYPE_LABELS.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label)))
    return expr


def hex_to_long(c: str | Column) -> Column:
    """Hex text to long, with or without '0x' and leading zeros; null unless it is all hex digits and fits.

    '33' is 51, as the writer parses log indexes. ``conv`` alone would accept
    trailing junk, hence the guard.
    """
    c = col_of(c)
    digits = F.regexp_replace(c, r"^(0[xX])?0*", "")
    fits = (F.length(digits) < 16) | ((F.length(digits) == 16) & (digits < "8"))
    return F.when(c.rlike(HEX_PATTERN) & fits, F.when(digits == "", 0).otherwise(F.conv(digits, 16, 10).cast("bigint")))


def long_to_hex(c: str | Column) -> Column:
    return F.concat(F.lit("0x"), F.lower(F.hex(col_of(c))))


def mul_div_wei(a: str | Column, b: str | Column) -> Column:
    """round_half_up(a * b / 10^18) for non-negative decimal(38,0) values, exactly.

    Spark decimals stop at 38 digits, and a * b alone reaches 76. With
    W = 10^18, a = a1 W + a0 and b = b1 W + b0, the result is
    a1 b1 W + a1 b0 + a0 b1 + floor((a0 b0 + W / 2) / W); every partial
    product fits, so only a result above 38 digits overflows.
    """
    w = F.lit(WEI).cast("decimal(19,0)")
    a, b = col_of(a), col_of(b)
    a0 = F.pmod(a, w).cast("decimal(18,0)")
    b0 = F.pmod(b, w).cast("decimal(18,0)")
    a1 = ((a - a0) / w).cast("decimal(20,0)")
    b1 = ((b - b0) / w).cast("decimal(20,0)")
    x = (a0 * b0 + F.lit(WEI // 2).cast("decimal(18,0)")).cast(AMOUNT_TYPE)
    low = ((x - F.pmod(x, w)) / w).cast("decimal(19,0)")
    high = (a1 * b1).cast(AMOUNT_TYPE) * w
    return (high.cast(AMOUNT_TYPE) + (a1 * b0).cast(AMOUNT_TYPE) + (a0 * b1).cast(AMOUNT_TYPE) + low).cast(
        AMOUNT_TYPE
    )


def valid_utf8_hex(c: str | Column) -> Column:
    """True for unprefixed, even-length, all-hex text (empty included)."""
    c = col_of(c)
    return F.coalesce(c.rlike(r"^([0-9a-fA-F]{2})*\z"), F.lit(False))


def decode_hex_payload(c: str | Column) -> tuple[Column, Column, Column]:
    """(text, raw bytes, valid) for an atom payload given as hex text.

    Valid hex that decodes to UTF-8 gives text; other valid hex gives bytes;
    anything else gives neither.
    """
    c = col_of(c)
    ok = valid_utf8_hex(c)
    raw = F.when(ok, F.unhex(c))
    text_ok = F.coalesce(F.is_valid_utf8(raw), F.lit(False))
    data = F.when(ok & text_ok, F.when(F.length(c) == 0, F.lit("")).otherwise(raw.cast("string")))
    raw_data = F.when(ok & ~text_ok & (F.length(c) > 0), raw)
    return data, raw_data, ok


@pandas_udf(StringType())
def _checksum_udf(keys: pd.Series) -> pd.Series:
    values = keys.tolist()
    uniq = sorted({k for k in values if isinstance(k, str)})
    mapping = dict(zip(uniq, keccak.checksum_hex40(uniq)))
    return pd.Series([mapping.get(k) if isinstance(k, str) else None for k in values], dtype=object)


def checksum(key: str | Column) -> Column:
    """EIP-55 checksummed '0x' address from a lower-case 40-digit key.

    Arrow-batched; each batch hashes its distinct keys once. Apply it to
    aggregated outputs so each account is hashed once per output row, not per
    event.
    """
    return _checksum_udf(col_of(key))


@pandas_udf(StringType())
def _counter_udf(digits: pd.Series) -> pd.Series:
    values = digits.tolist()
    uniq = sorted({d for d in values if isinstance(d, str) and _EVEN_HEX.fullmatch(d)})
    mapping = dict(zip(uniq, keccak.counter_term_hex([bytes.fromhex(u) for u in uniq])))
    return pd.Series([mapping.get(d) if isinstance(d, str) else None for d in values], dtype=object)


def counter_term(term_id: str | Column) -> Column:
    """Counter term id of a normalised triple term id, null for odd or non-hex digits."""
    return _counter_udf(term_digits(term_id))

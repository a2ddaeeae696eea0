"""Serving queries: rankings, filtered lookups and holdings valuation.

Rankings use ``orderBy(...).limit(k)``, which plans as a TakeOrderedAndProject:
each partition keeps its own top k and only k rows per partition reach the
final merge, so no task ever holds a whole table. Every ranking breaks ties
by key so its result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first k rows by ``order``, numbered 1..k in a ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_vaults_by_market_cap(vaults: DataFrame, k: int = 10) -> DataFrame:
    return top_k(
        vaults,
        [F.desc("market_cap"), F.asc("term_id"), F.asc("curve_id")],
        k,
        ["term_id", "curve_id", "market_cap", "total_assets", "position_count"],
    )


def top_terms_by_assets(terms: DataFrame, k: int = 20) -> DataFrame:
    return top_k(terms, [F.desc("total_assets"), F.asc("id")], k, ["id", "type", "total_assets", "total_market_cap"])


def top_triples_by_market_cap(triple_terms: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        triple_terms,
        [F.desc("total_market_cap"), F.asc("term_id")],
        k,
        ["term_id", "counter_term_id", "total_market_cap", "total_position_count"],
    )


def top_predicate_objects(pairs: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        pairs,
        [F.desc("triple_count"), F.desc("total_market_cap"), F.asc("predicate_id"), F.asc("object_id")],
        k,
        ["predicate_id", "object_id", "triple_count", "total_market_cap"],
    )


def recent_vaults(price_state: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        price_state,
        [F.desc("last_price_event_block"), F.desc("last_price_event_log_index"), F.asc("term_id"), F.asc("curve_id")],
        k,
        ["term_id", "curve_id", "last_price_event_block", "current_share_price"],
    )


def active_positions(positions: DataFrame, account: str | None = None, term: str | None = None) -> DataFrame:
    """Positions with shares > 0, optionally for one account and/or term."""
    cond = F.col("shares") > 0
    if account is not None:
        cond = cond & (F.lower("account_id") == F.lower(F.lit(account)))
    if term is not None:
        cond = cond & (F.col("term_id") == C.normalize_term(F.lit(term)))
    return positions.filter(cond).select(
        "account_id",
        "term_id",
        "curve_id",
        "shares",
        "total_deposit_assets_after_total_fees",
        (F.col("shares") > F.lit(C.WEI).cast(C.AMOUNT_TYPE)).alias("significant"),
    )


def triple_lookup(
    triples: DataFrame,
    atoms: DataFrame,
    subject: str | None = None,
    predicate: str | None = None,
    obj: str | None = None,
    creator: str | None = None,
) -> DataFrame:
    """Triples matching every bound role, with subject and object atom text."""
    cond = F.lit(True)
    for colname, value in (("subject_id", subject), ("predicate_id", predicate), ("object_id", obj)):
        if value is not None:
            cond = cond & (F.col(colname) == C.normalize_term(F.lit(value)))
    if creator is not None:
        cond = cond & (F.lower("creator_id") == F.lower(F.lit(creator)))
    t = triples.filter(cond)
    subj = atoms.select(F.col("term_id").alias("subject_id"), F.col("data").alias("subject_data"))
    objs = atoms.select(F.col("term_id").alias("object_id"), F.col("data").alias("object_data"))
    return t.join(subj, "subject_id", "left").join(objs, "object_id", "left").select(
        "term_id", "subject_id", "predicate_id", "object_id", "creator_id", "subject_data", "object_data"
    )


def account_holdings_value(positions: DataFrame, vaults: DataFrame) -> DataFrame:
    """Per account: active positions and their value at current share prices.

    The join is on the vault key; a very popular vault is a skewed key that
    adaptive execution splits. The per-account aggregate has a partial phase.
    """
    active = positions.filter(F.col("shares") > 0).select("account_id", "term_id", "curve_id", "shares")
    prices = vaults.select("term_id", "curve_id", "current_share_price")
    j = active.join(prices, ["term_id", "curve_id"], "left")
    value = F.coalesce(C.mul_div_wei("shares", "current_share_price"), F.lit(0).cast(C.AMOUNT_TYPE))
    return j.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("active_positions"), F.sum(value).cast(C.AMOUNT_TYPE).alias("value")
    )

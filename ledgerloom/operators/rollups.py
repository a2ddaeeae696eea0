"""Rollups over vaults and triples: terms, triple vaults and claim pairs.

All joins are equi-joins on term ids; roles are exploded into rows rather
than joined with ``OR`` (which would plan as a nested loop). Pair rollups
(predicate, object) and (subject, predicate) are plain aggregates whose
partial phase absorbs very common predicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C


def term_rollup(vaults: DataFrame) -> DataFrame:
    """Snapshot-style term totals: one row per (term, vault type) over its curves."""
    return (
        vaults.filter(F.col("vault_type").isNotNull())
        .groupBy("term_id", "vault_type")
        .agg(
            F.sum("total_assets").alias("total_assets"),
            F.sum("market_cap").alias("total_market_cap"),
            F.min("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
        )
        .select(
            F.col("term_id").alias("id"),
            F.col("vault_type").alias("type"),
            F.when(F.col("vault_type") == "Atom", F.col("term_id")).alias("atom_id"),
            F.when(F.col("vault_type").isin("Triple", "CounterTriple"), F.col("term_id")).alias("triple_id"),
            "total_assets",
            "total_market_cap",
            "created_at",
            "updated_at",
        )
    )


# Priority of a term's kind when one id appears in several sources: lower wins.
_KIND_PRIORITY = {"Atom": 0, "Triple": 1, "Unknown": 2}


def term_registry(atoms: DataFrame, triples: DataFrame, vaults: DataFrame) -> DataFrame:
    """Live-style term table: every atom, triple and counter triple plus other priced terms.

    One union and one aggregate: ids carry a kind priority and vault rows carry
    money, so the type and the totals come out of a single shuffle by id.
    """
    none_amt = F.lit(None).cast(C.AMOUNT_TYPE)
    atom_ids = atoms.select(
        F.col("term_id").alias("id"), F.lit(_KIND_PRIORITY["Atom"]).alias("prio"), none_amt.alias("a"), none_amt.alias("m")
    )
    triple_ids = triples.select(
        F.explode(F.array("term_id", "counter_term_id")).alias("id"),
        F.lit(_KIND_PRIORITY["Triple"]).alias("prio"),
        none_amt.alias("a"),
        none_amt.alias("m"),
    ).filter(F.col("id").isNotNull())
    vault_rows = vaults.select(
        F.col("term_id").alias("id"),
        F.lit(_KIND_PRIORITY["Unknown"]).alias("prio"),
        F.col("total_assets").alias("a"),
        F.col("market_cap").alias("m"),
    )
    agg = (
        atom_ids.unionByName(triple_ids)
        .unionByName(vault_rows)
        .groupBy("id")
        .agg(F.min("prio").alias("prio"), F.sum("a").alias("a"), F.sum("m").alias("m"))
    )
    kind = (
        F.when(F.col("prio") == _KIND_PRIORITY["Atom"], "Atom")
        .when(F.col("prio") == _KIND_PRIORITY["Triple"], "Triple")
        .otherwise("Unknown")
    )
    return agg.select(
        "id",
        kind.alias("type"),
        F.when(F.col("prio") == _KIND_PRIORITY["Atom"], F.col("id")).alias("atom_id"),
        F.when(F.col("prio") == _KIND_PRIORITY["Triple"], F.col("id")).alias("triple_id"),
        F.coalesce("a", C.zero_amount()).alias("total_assets"),
        F.coalesce("m", C.zero_amount()).alias("total_market_cap"),
    )


# what a term can be to a triple
ROLES = ("term_id", "counter_term_id", "subject_id", "predicate_id", "object_id")


def affected_triples(triples: DataFrame, dirty: DataFrame) -> DataFrame:
    """Triples in which a dirty term plays any role, each once.

    Roles are exploded into rows and equi-joined, never an OR join.
    """
    roles = triples.select(
        "term_id", F.explode(F.array(*[F.col(r) for r in ROLES])).alias("role_id")
    ).filter(F.col("role_id").isNotNull())
    hit = roles.join(dirty.select(F.col("term_id").alias("role_id")).distinct(), "role_id", "left_semi")
    return hit.select("term_id").distinct()


def _triple_sides(triples: DataFrame) -> DataFrame:
    """Two rows per triple: its pro side and its counter side."""
    return triples.select(
        "term_id",
        "counter_term_id",
        "last_event_block",
        F.explode(
            F.array(
                F.struct(F.col("term_id").alias("side_term"), F.lit("Triple").alias("side_type")),
                F.struct(F.col("counter_term_id").alias("side_term"), F.lit("CounterTriple").alias("side_type")),
            )
        ).alias("s"),
    ).select("term_id", "counter_term_id", "last_event_block", "s.side_term", "s.side_type")


def triple_vault(triples: DataFrame, vaults: DataFrame) -> DataFrame:
    """Per triple and curve, its pro and counter vaults combined.

    A side matches only a vault of the expected type. Block is the greatest of
    the sides' last price block and the triple's last event block.
    """
    v = vaults.select(
        F.col("term_id").alias("side_term"),
        F.col("vault_type").alias("side_type"),
        "curve_id",
        "total_shares",
        "total_assets",
        "position_count",
        "market_cap",
        "last_price_event_block",
    )
    joined = _triple_sides(triples).join(v, ["side_term", "side_type"], "inner")
    return joined.groupBy("term_id", "counter_term_id", "curve_id").agg(
        F.sum("total_shares").alias("total_shares"),
        F.sum("total_assets").alias("total_assets"),
        F.sum("position_count").cast("bigint").alias("position_count"),
        F.sum("market_cap").alias("market_cap"),
        F.greatest(F.max("last_price_event_block"), F.max("last_event_block")).alias("block_number"),
    )


def triple_vault_both_sides(triples: DataFrame, vaults: DataFrame) -> DataFrame:
    """Live variant: only curves where both the pro and the counter vault exist, any type."""
    cols = ["curve_id", "total_shares", "total_assets", "position_count", "market_cap"]
    pro = vaults.select(F.col("term_id"), *[F.col(c).alias(c if c == "curve_id" else f"p_{c}") for c in cols])
    con = vaults.select(
        F.col("term_id").alias("counter_term_id"), *[F.col(c).alias(c if c == "curve_id" else f"c_{c}") for c in cols]
    )
    t = triples.select("term_id", "counter_term_id").filter(F.col("counter_term_id").isNotNull())
    j = t.join(pro, "term_id").join(con, ["counter_term_id", "curve_id"])
    return j.select(
        "term_id",
        "counter_term_id",
        "curve_id",
        (F.col("p_total_shares") + F.col("c_total_shares")).cast(C.AMOUNT_TYPE).alias("total_shares"),
        (F.col("p_total_assets") + F.col("c_total_assets")).cast(C.AMOUNT_TYPE).alias("total_assets"),
        (F.col("p_position_count") + F.col("c_position_count")).cast("bigint").alias("position_count"),
        (F.col("p_market_cap") + F.col("c_market_cap")).cast(C.AMOUNT_TYPE).alias("market_cap"),
    )


def triple_term(triple_vaults: DataFrame) -> DataFrame:
    """Per triple, totals of both sides over all curves."""
    return triple_vaults.groupBy("term_id", "counter_term_id").agg(
        F.sum("total_assets").alias("total_assets"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("position_count").cast("bigint").alias("total_position_count"),
    )


def _pair_rollup(triples: DataFrame, triple_terms: DataFrame, first: str, second: str) -> DataFrame:
    # triples hold one row per term and triple_term one per (term, counter), so
    # a plain count is the distinct triple count without an Expand stage
    totals = triple_terms.select("term_id", "total_position_count", "total_market_cap")
    return (
        triples.select("term_id", first, second)
        .join(totals, "term_id", "left")
        .groupBy(first, second)
        .agg(
            F.count(F.lit(1)).alias("triple_count"),
            F.coalesce(F.sum("total_position_count"), C.zero_long()).cast("bigint").alias("total_position_count"),
            F.coalesce(F.sum("total_market_cap"), C.zero_amount()).alias("total_market_cap"),
        )
    )


def predicate_object(triples: DataFrame, triple_terms: DataFrame) -> DataFrame:
    """Claims per (predicate, object): triple count, holders, market cap; unstaked included."""
    return _pair_rollup(triples, triple_terms, "predicate_id", "object_id")


def subject_predicate(triples: DataFrame, triple_terms: DataFrame) -> DataFrame:
    """Claims per (subject, predicate): triple count, holders, market cap; unstaked included."""
    return _pair_rollup(triples, triple_terms, "subject_id", "predicate_id")


def claim_support(triples: DataFrame, vaults: DataFrame, holders: DataFrame) -> DataFrame:
    """Per triple, the money and the accounts for and against it, unstaked triples included.

    ``holders`` has one row per account_key, term_id and curve_id with a positive
    balance. Accounts are reduced to one row per triple before they are counted, so
    an account counts once per side on any number of curves.
    """
    sides = _triple_sides(triples).select("term_id", "side_term", "side_type")
    v = vaults.select(F.col("term_id").alias("side_term"), F.col("vault_type").alias("side_type"), "curve_id", "market_cap")
    staked = sides.join(v, ["side_term", "side_type"]).withColumn("pro", F.col("side_type") == "Triple")
    money = staked.groupBy("term_id").agg(
        F.sum(F.when(F.col("pro"), F.col("market_cap"))).alias("for_market_cap"),
        F.sum(F.when(~F.col("pro"), F.col("market_cap"))).alias("against_market_cap"),
    )
    accounts = (
        staked.select("term_id", "side_term", "curve_id", "pro")
        .join(holders.select(F.col("term_id").alias("side_term"), "curve_id", "account_key"), ["side_term", "curve_id"])
        .groupBy("term_id", "account_key")
        .agg(F.bool_or("pro").alias("pro"), F.bool_or(~F.col("pro")).alias("con"))
        .groupBy("term_id")
        .agg(
            F.count_if("pro").alias("for_accounts"),
            F.count_if("con").alias("against_accounts"),
            F.count_if(F.col("pro") & F.col("con")).alias("both_accounts"),
        )
    )
    rows = triples.select("term_id", "counter_term_id").join(money, "term_id", "left").join(accounts, "term_id", "left")
    caps, counts = ["for_market_cap", "against_market_cap"], ["for_accounts", "against_accounts", "both_accounts"]
    filled = rows.select(
        "term_id",
        "counter_term_id",
        *[F.coalesce(c, C.zero_amount()).alias(c) for c in caps],
        *[F.coalesce(c, C.zero_long()).alias(c) for c in counts],
    )
    pro, con = (F.col(c).cast("double") for c in caps)
    return filled.withColumn("support", F.try_divide(pro, pro + con))

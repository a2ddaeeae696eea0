"""Current state tables: atom, triple, position and vault.

Each table comes from totals over the cleaned logs. ``*_rows`` gives each event as
totals of its own, and ``*_totals`` adds up totals per key. Totals of totals are the
totals of all their events, so stored ones can take in new events without reading
old ones again. "Newest" always means the greatest (block_number, log_index), which
leads the structs that are compared; arrival time and wall clock never decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C

POSITION_KEY = ["account_id", "term_id", "curve_id"]
VAULT_KEY = ["term_id", "curve_id"]


def _ordered(*columns: str) -> Column:
    """A struct that compares by the event's place in the chain."""
    return F.struct("block_number", "log_index", *columns)


def _creations(events: DataFrame, *columns: str) -> DataFrame:
    return events.select("term_id", _ordered(*columns, "block_timestamp").alias("newest"), F.col("block_timestamp").alias("created_at"))


def creation_totals(rows: DataFrame) -> DataFrame:
    """Per term, its newest creation event and the time of the first."""
    return rows.groupBy("term_id").agg(F.max("newest").alias("newest"), F.min("created_at").alias("created_at"))


def atom_rows(atoms: DataFrame) -> DataFrame:
    return _creations(atoms, "creator_key", "atom_wallet", "data", "raw_data")


def triple_rows(triples: DataFrame) -> DataFrame:
    return _creations(triples, "subject_id", "predicate_id", "object_id", "creator_key")


def atoms_of(totals: DataFrame) -> DataFrame:
    return totals.select(
        "term_id",
        C.checksum("newest.creator_key").alias("creator_id"),
        F.col("newest.atom_wallet").alias("wallet_id"),
        F.col("newest.data").alias("data"),
        F.col("newest.raw_data").alias("raw_data"),
        F.lit("Pending").alias("resolving_status"),
        F.col("newest.block_number").alias("last_event_block"),
        F.col("newest.log_index").alias("last_event_log_index"),
        "created_at",
        F.col("newest.block_timestamp").alias("updated_at"),
    )


def triples_of(totals: DataFrame) -> DataFrame:
    return totals.select(
        "term_id",
        C.counter_term("term_id").alias("counter_term_id"),
        F.col("newest.subject_id").alias("subject_id"),
        F.col("newest.predicate_id").alias("predicate_id"),
        F.col("newest.object_id").alias("object_id"),
        C.checksum("newest.creator_key").alias("creator_id"),
        F.col("newest.block_number").alias("last_event_block"),
        F.col("newest.log_index").alias("last_event_log_index"),
        "created_at",
        F.col("newest.block_timestamp").alias("updated_at"),
    )


def atom_state(atoms: DataFrame) -> DataFrame:
    """Newest creation event per atom term; enrichment is left pending."""
    return atoms_of(creation_totals(atom_rows(atoms)))


def triple_state(triples: DataFrame) -> DataFrame:
    """Newest creation event per triple term, with its derived counter term id."""
    return triples_of(creation_totals(triple_rows(triples)))


def money_events(deposits: DataFrame, redeems: DataFrame, redeem_account: str = "receiver") -> DataFrame:
    """Deposits and redeems as one stream of position events.

    A deposit belongs to its receiver; a redeem to its receiver (live rule) or
    its sender (snapshot rule). Rows with an unusable account are dropped.
    """
    if redeem_account not in ("receiver", "sender"):
        raise ValueError("redeem_account must be 'receiver' or 'sender'")
    common = ["term_id", "curve_id", "block_number", "log_index", "block_timestamp", "total_shares"]
    d = deposits.filter("accounts_ok").select(
        F.col("receiver_key").alias("account_key"),
        *common,
        F.lit(0).alias("is_redeem"),
        F.col("assets_after_fees").alias("deposit_amount"),
        F.lit(None).cast(C.AMOUNT_TYPE).alias("redeem_amount"),
    )
    r = redeems.filter("accounts_ok").select(
        F.col(f"{redeem_account}_key").alias("account_key"),
        *common,
        F.lit(1).alias("is_redeem"),
        F.lit(None).cast(C.AMOUNT_TYPE).alias("deposit_amount"),
        F.col("assets").alias("redeem_amount"),
    )
    return d.unionByName(r)


def position_rows(events: DataFrame) -> DataFrame:
    """Every position event as the totals of a holder with this event only."""
    is_dep = F.col("is_redeem") == 0
    return events.select(
        "account_key",
        "term_id",
        "curve_id",
        F.struct("block_number", "log_index", "is_redeem", "total_shares", "block_timestamp").alias("newest"),
        F.col("deposit_amount").alias("deposits"),
        F.col("redeem_amount").alias("redeems"),
        F.when(is_dep, _ordered("block_timestamp")).alias("first_dep"),
        F.when(is_dep, _ordered()).alias("last_dep"),
        F.when(~is_dep, _ordered()).alias("last_red"),
    )


def position_totals(rows: DataFrame) -> DataFrame:
    """All position measures per holder, keyed by account digits.

    The balance is the ``total_shares`` of the newest event of either kind,
    never a sum of deltas; on an exact (block, log index) tie the redeem wins.
    Flows add every event however late it arrived.
    """
    return rows.groupBy("account_key", "term_id", "curve_id").agg(
        F.max("newest").alias("newest"),
        F.sum("deposits").alias("deposits"),
        F.sum("redeems").alias("redeems"),
        F.min("first_dep").alias("first_dep"),
        F.max("last_dep").alias("last_dep"),
        F.max("last_red").alias("last_red"),
    )


def positions_of(totals: DataFrame) -> DataFrame:
    return totals.select(
        C.checksum("account_key").alias("account_id"),
        "term_id",
        "curve_id",
        F.col("newest.total_shares").alias("shares"),
        F.coalesce("deposits", C.zero_amount()).alias("total_deposit_assets_after_total_fees"),
        F.coalesce("redeems", C.zero_amount()).alias("total_redeem_assets_for_receiver"),
        F.col("newest.block_number").alias("last_shares_event_block"),
        F.col("newest.log_index").alias("last_shares_event_log_index"),
        F.col("last_dep.block_number").alias("last_deposit_block"),
        F.col("last_dep.log_index").alias("last_deposit_log_index"),
        F.col("last_red.block_number").alias("last_redeem_block"),
        F.col("last_red.log_index").alias("last_redeem_log_index"),
        F.col("first_dep.block_timestamp").alias("created_at"),
        F.col("newest.block_timestamp").alias("updated_at"),
    )


def position(deposits: DataFrame, redeems: DataFrame, redeem_account: str = "receiver") -> DataFrame:
    """Full position table, one row per (account, term, curve) in either log."""
    return positions_of(position_totals(position_rows(money_events(deposits, redeems, redeem_account))))


def position_balance(deposits: DataFrame, redeems: DataFrame) -> DataFrame:
    return position(deposits, redeems).select(
        *POSITION_KEY, "shares", "last_shares_event_block", "last_shares_event_log_index"
    )


def position_flows(deposits: DataFrame, redeems: DataFrame) -> DataFrame:
    return position(deposits, redeems).select(
        *POSITION_KEY,
        F.col("total_deposit_assets_after_total_fees").alias("deposits"),
        F.col("total_redeem_assets_for_receiver").alias("redeems"),
    )


def vault_rows(prices: DataFrame, deposits: DataFrame | None = None) -> DataFrame:
    """Every price event, and every deposit with valid accounts, as the totals of a vault with this event only."""
    price = _ordered("share_price", "total_assets", "total_shares", "vault_type", "block_timestamp")
    deposit = _ordered("vault_type", "block_timestamp")
    deposit_type = "struct<block_number: bigint, log_index: bigint, vault_type: smallint, block_timestamp: timestamp>"
    rows = prices.select(*VAULT_KEY, price.alias("price"), F.col("block_timestamp").alias("priced_since"), F.lit(None).cast(deposit_type).alias("first_deposit"))
    if deposits is None:
        return rows
    return rows.unionByName(deposits.where("accounts_ok").select(*VAULT_KEY, deposit.alias("first_deposit")), allowMissingColumns=True)


def vault_totals(rows: DataFrame) -> DataFrame:
    """Per vault, its newest price, the time of its first price and its first deposit."""
    return rows.groupBy(*VAULT_KEY).agg(F.max("price").alias("price"), F.min("priced_since").alias("priced_since"), F.min("first_deposit").alias("first_deposit"))


def prices_of(totals: DataFrame) -> DataFrame:
    return totals.where("price is not null").select(
        *VAULT_KEY,
        F.col("price.share_price").alias("current_share_price"),
        F.col("price.total_assets").alias("total_assets"),
        F.col("price.total_shares").alias("total_shares"),
        C.vault_type_label("price.vault_type").alias("vault_type"),
        F.col("price.block_number").alias("last_price_event_block"),
        F.col("price.log_index").alias("last_price_event_log_index"),
        F.col("priced_since").alias("created_at"),
        F.col("price.block_timestamp").alias("updated_at"),
    )


def unpriced_of(totals: DataFrame) -> DataFrame:
    return totals.where("price is null and first_deposit is not null").select(
        *VAULT_KEY,
        C.vault_type_label("first_deposit.vault_type").alias("vault_type"),
        F.col("first_deposit.block_number").alias("first_deposit_block"),
        F.col("first_deposit.block_timestamp").alias("created_at"),
    )


def vault_price_state(prices: DataFrame) -> DataFrame:
    """Newest price event per vault, labelled type, first event time."""
    return prices_of(vault_totals(vault_rows(prices)))


def vault_market_cap(price_state: DataFrame) -> DataFrame:
    return price_state.select(*VAULT_KEY, C.mul_div_wei("total_shares", "current_share_price").alias("market_cap"))


def vault_unpriced(deposits: DataFrame, prices: DataFrame) -> DataFrame:
    """Deposit-created vaults with no price event: zero-valued stubs.

    Typed and timed by their earliest deposit with valid accounts. A redeem never
    creates a vault.
    """
    return unpriced_of(vault_totals(vault_rows(prices, deposits)))


def vault_position_count(positions: DataFrame) -> DataFrame:
    """Holders with a positive balance per vault that has any position."""
    return positions.groupBy(*VAULT_KEY).agg(F.count_if(F.col("shares") > 0).cast("bigint").alias("position_count"))


def vault(prices: DataFrame, deposits: DataFrame, positions: DataFrame, include_unpriced: bool = True) -> DataFrame:
    """Priced vaults plus deposit-only stubs, with market cap and holder count."""
    totals = vault_totals(vault_rows(prices, deposits if include_unpriced else None))
    return vaults_of(totals, vault_position_count(positions))


def vaults_of(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Vaults from their totals and their numbers of holders. An unpriced vault is worth nothing."""
    priced = F.col("price").isNotNull()
    amounts = {c: F.coalesce(f"price.{c}", C.zero_amount()) for c in ("total_shares", "share_price", "total_assets")}
    rows = totals.where("price is not null or first_deposit is not null").join(counts, VAULT_KEY, "left")
    return rows.select(
        *VAULT_KEY,
        amounts["total_shares"].alias("total_shares"),
        amounts["share_price"].alias("current_share_price"),
        amounts["total_assets"].alias("total_assets"),
        F.when(priced, C.mul_div_wei("price.total_shares", "price.share_price")).otherwise(C.zero_amount()).alias("market_cap"),
        F.coalesce("position_count", C.zero_long()).alias("position_count"),
        C.vault_type_label(F.when(priced, F.col("price.vault_type")).otherwise(F.col("first_deposit.vault_type"))).alias("vault_type"),
        F.col("price.block_number").alias("last_price_event_block"),
        F.col("price.log_index").alias("last_price_event_log_index"),
        F.when(priced, F.col("priced_since")).otherwise(F.col("first_deposit.block_timestamp")).alias("created_at"),
        F.when(priced, F.col("price.block_timestamp")).otherwise(F.col("first_deposit.block_timestamp")).alias("updated_at"),
    )

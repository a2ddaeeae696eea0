"""How balances and vaults came to be: continuity checks and per-day history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import columns as C
from ledgerloom.operators.state import VAULT_KEY, money_events

#: Blocks in a day, at 12 seconds each.
PERIOD_BLOCKS = 7200

HOLDER_KEY = ["account_key", "term_id", "curve_id"]


def period_start(block: str = "block_number") -> Column:
    return (F.col(block) - F.pmod(block, F.lit(PERIOD_BLOCKS))).cast("bigint")


def _reported_balances(deposits: DataFrame, redeems: DataFrame) -> DataFrame:
    """Deposits of their receiver and redeems of their sender, whose balances they report."""

    def side(df: DataFrame, account: str, event_type: str, sign: int) -> DataFrame:
        return df.where("accounts_ok").select(
            F.col(account).alias("account_key"),
            "term_id",
            "curve_id",
            F.lit(event_type).alias("event_type"),
            "transaction_hash",
            "log_index",
            "block_number",
            (F.col("shares") * sign).cast(C.AMOUNT_TYPE).alias("change"),
            F.col("total_shares").alias("reported_shares"),
        )

    return side(deposits, "receiver_key", "Deposited", 1).unionByName(side(redeems, "sender_key", "Redeemed", -1))


def balance_breaks(deposits: DataFrame, redeems: DataFrame) -> DataFrame:
    """Events whose reported balance is not the holder's previous one plus or minus their shares.

    Events are compared within each holder's day. Only each day's first event and
    the breaks found go on to a second pass, which hands the balance over from day
    to day, so a holder with very many events is never one task's work. An expected
    balance beyond 38 digits is null and counts as a break.
    """
    order = [F.col(c) for c in ("block_number", "log_index", "event_type", "transaction_hash")]  # 'Deposited' sorts before 'Redeemed'
    day = Window.partitionBy(*HOLDER_KEY, "period").orderBy(*order)
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    events = (
        _reported_balances(deposits, redeems)
        .withColumn("period", period_start())
        .withColumn("previous", F.lag("reported_shares").over(day))
        .withColumn("day_end", F.last("reported_shares").over(whole_day))
        .withColumn("opens_day", F.col("previous").isNull())
    )
    broken = ~F.col("reported_shares").eqNullSafe(F.try_add("previous", "change"))
    days = Window.partitionBy(*HOLDER_KEY, F.when(~F.col("opens_day"), F.col("period"))).orderBy(*order)
    carried = F.coalesce(F.lag("day_end").over(days), C.zero_amount())
    return (
        events.where(F.col("opens_day") | broken)
        .withColumn("carried", carried)
        .withColumn("previous", F.coalesce("previous", "carried"))
        .where(broken)
        .select(
            C.checksum("account_key").alias("account_id"),
            "term_id",
            "curve_id",
            "event_type",
            "transaction_hash",
            "log_index",
            "block_number",
            F.try_add("previous", "change").cast(C.AMOUNT_TYPE).alias("expected_shares"),
            "reported_shares",
        )
    )


def vault_history(prices: DataFrame, deposits: DataFrame, redeems: DataFrame) -> DataFrame:
    """One row per vault and day with an event: the day's flows and price range, and the state at its end.

    Events are first reduced to one row per holder and day, and to one per vault and
    day. Only those are put in order to carry prices and holder counts forward.
    """
    money = (
        money_events(deposits, redeems)
        .groupBy(*HOLDER_KEY, period_start().alias("period_start_block"))
        .agg(
            F.sum("deposit_amount").alias("deposited"),
            F.sum("redeem_amount").alias("redeemed"),
            F.max_by("total_shares", F.struct("block_number", "log_index", "is_redeem")).alias("shares"),
        )
    )
    holds = (F.col("shares") > 0).cast("bigint")
    held = F.lag(holds, 1, 0).over(Window.partitionBy(*HOLDER_KEY).orderBy("period_start_block"))
    flows = money.select(*VAULT_KEY, "period_start_block", "deposited", "redeemed", (holds - held).alias("new_holders"))
    quotes = prices.select(
        *VAULT_KEY,
        period_start().alias("period_start_block"),
        "share_price",
        F.struct("block_number", "log_index", "share_price", "total_assets", "total_shares").alias("quote"),
    )
    days = (
        flows.unionByName(quotes, allowMissingColumns=True)
        .groupBy(*VAULT_KEY, "period_start_block")
        .agg(
            F.coalesce(F.sum("deposited"), C.zero_amount()).alias("deposited"),
            F.coalesce(F.sum("redeemed"), C.zero_amount()).alias("redeemed"),
            F.min("share_price").alias("low_price"),
            F.max("share_price").alias("high_price"),
            F.max("quote").alias("quote"),
            F.coalesce(F.sum("new_holders"), C.zero_long()).alias("new_holders"),
        )
    )
    so_far = Window.partitionBy(*VAULT_KEY).orderBy("period_start_block").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        *VAULT_KEY,
        "period_start_block",
        "deposited",
        "redeemed",
        "low_price",
        "high_price",
        F.last("quote", ignorenulls=True).over(so_far).alias("quote"),
        F.sum("new_holders").over(so_far).alias("holders"),
    ).select(
        *VAULT_KEY,
        "period_start_block",
        "deposited",
        "redeemed",
        "low_price",
        "high_price",
        "quote.share_price",
        "quote.total_assets",
        C.mul_div_wei("quote.total_shares", "quote.share_price").alias("market_cap"),
        "holders",
    )

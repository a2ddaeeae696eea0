"""Recording rules, sustained-condition alerts, inhibition and grouping.

``recorded_series`` evaluates the monitoring signals, those of the process log for
each event type on a fixed step over a trailing window, giving one long table
``(ts, signal, instance, event_type, value)``. ``sustained_alerts`` joins it with the
alert rules (a fixed, small table, broadcast) and finds episodes in which a rule's
condition holds at every step for at least the rule's hold time. ``alert_digest``
applies inhibition and groups episodes for delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators import telemetry as T

SERIES_COLUMNS = ["ts", "signal", "instance", "event_type", "value", "max_gap_s"]
SCRAPE_STALENESS_S = 3_600  # a scraped value stands until the next scrape, at most this long


# counters of the database behind each writer, and the signals of their rates per second
RATES = {
    "db_commits_total": "commit_rate",
    "db_rollbacks_total": "rollback_rate",
    "db_deadlocks_total": "deadlock_rate",
    "db_conflicts_total": "conflict_rate",
    "db_inserts_total": "insert_rate",
    "db_updates_total": "update_rate",
    "db_deletes_total": "delete_rate",
    "db_reads_total": "read_rate",
}
# gauges that are signals as they are
GAUGES = {"writer_healthy": "healthy", "up": "up", "pool_connections_in_use": "pool_in_use", "db_connections_active": "connections_active", "db_size_bytes": "db_size_bytes"}


def _long(df: DataFrame, signals: dict[str, Column]) -> DataFrame:
    """One row per signal that has a value; ``df`` has ts, instance and event_type."""
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("signal"), value.cast("double").alias("value")) for name, value in signals.items()]))
    return df.select("ts", "instance", "event_type", values.alias("s")).select("ts", "s.signal", "instance", "event_type", "s.value").where("value is not null")


def event_signals(log: DataFrame, window_s: int, step_s: int) -> DataFrame:
    """Outcomes and latencies of each event type over the trailing window; none while it is idle."""
    window = F.window("ts", f"{window_s} seconds", f"{step_s} seconds").alias("w")
    quantiles = F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))
    rows = log.groupBy(window, "event_type").agg(
        F.count("*").alias("n"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("duration_s") <= 1).alias("quick"),
        *[F.percentile_approx(c, quantiles, 10_000).alias(f"{c}_q") for c in ("duration_s", "cascade_s")],
        *[F.avg(c).alias(f"{c}_mean") for c in ("duration_s", "cascade_s")],
        F.sum("duration_s").alias("duration"),
        F.sum("cascade_s").alias("cascade"),
    )
    rows = rows.select("*", F.col("w.end").alias("ts"), F.lit("").alias("instance"), F.sum("n").over(Window.partitionBy("w")).alias("all"))
    signals = {
        "failure_pct": F.col("failed") * 100.0 / F.col("n"),
        "success_pct": 100 - F.col("failed") * 100.0 / F.col("n"),
        "failed_rate": F.col("failed") / float(window_s),
        "event_share_pct": F.col("n") * 100.0 / F.col("all"),
        "within_1s_pct": F.col("quick") * 100.0 / F.col("n"),
        "cascade_overhead_pct": F.try_divide(F.col("cascade") * 100.0, F.col("duration")),
        "event_mean_s": F.col("duration_s_mean"),
        "cascade_mean_s": F.col("cascade_s_mean"),
    }
    for i, q in enumerate(("p50", "p95", "p99")):
        signals |= {f"event_{q}_s": F.get("duration_s_q", F.lit(i)), f"cascade_{q}_s": F.get("cascade_s_q", F.lit(i))}
    return _long(rows, signals)


def rate_signals(log: DataFrame, window_s: int) -> DataFrame:
    """Each event type's rate, zero while idle, and how it compares with the hour before."""
    minutes = T.minute_counts_by_type(log)
    window = Window.partitionBy("event_type", "day").orderBy("minute_start")
    recent = F.sum("events").over(window.rowsBetween(1 - window_s // 60, 0))
    hour = window.rowsBetween(-59, 0)
    rows = T.days_with_hour_before(minutes).select(
        "*", recent.alias("recent"), F.sum("events").over(hour).alias("hour"), F.max("events").over(hour).alias("peak")
    )
    rows = rows.where(~F.col("carried")).join(T.with_hour_mean(minutes, ("event_type",)).drop("events"), ["event_type", "minute_start"])
    rows = rows.select("*", (F.col("minute_start") + F.expr("INTERVAL 60 SECONDS")).alias("ts"), F.lit("").alias("instance"))
    operations = F.create_map(*[F.lit(x) for t, ops in T.OPERATIONS.items() for x in (t, len(ops))])
    rate = F.col("recent") / float(window_s)
    return _long(
        rows,
        {
            "event_rate": rate,
            "operation_rate": rate * operations[F.col("event_type")],
            "rate_to_hour_mean": F.try_divide(F.col("events"), F.col("hour_mean")),
            "events_1h": F.col("hour"),
            "peak_rate_1h": F.col("peak") / 60.0,
        },
    )


def scraped_signals(samples: DataFrame, window_s: int) -> DataFrame:
    """Signals of each writer instance and its database, at the times of their scrapes."""
    blank, instance = F.lit("").alias("event_type"), T.label("labels", "instance").alias("instance")
    seconds = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    names = F.create_map(*[F.lit(x) for pair in (RATES | GAUGES).items() for x in pair])
    steps = T.counter_steps(samples.where(F.col("metric").isin(*RATES)))
    rates = steps.select("ts", names[F.col("metric")].alias("signal"), instance, blank, (F.col("increase") / seconds).alias("value"))
    gauges = T.distinct_samples(samples.where(F.col("metric").isin(*GAUGES)))
    sizes = T.consecutive_pairs(gauges.where("metric = 'db_size_bytes'"), ["labels"], "ts", ["value"])
    growth = sizes.select("ts", F.lit("db_growth_rate").alias("signal"), instance, blank, ((F.col("value") - F.col("prev_value")) / seconds).alias("value"))
    gauges = gauges.select("ts", names[F.col("metric")].alias("signal"), instance, blank, "value")
    use = T.metric_ratios(samples).select("ts", F.col("ratio").alias("signal"), "instance", blank, "value")
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(window_s))
    ratios = T.db_counter_ratios(samples, window_s).select(end.alias("ts"), F.col("ratio").alias("signal"), "instance", blank, "value")
    return T.union_all([rates, growth, gauges, use, ratios])


def recorded_series(
    log: DataFrame, samples: DataFrame, window_s: int = 300, step_s: int = 60, staleness_s: int = SCRAPE_STALENESS_S
) -> DataFrame:
    """All recorded signals. Those of the process log are evaluated every ``step_s`` over the trailing ``window_s``.

    ``max_gap_s`` is how far apart two evaluations of a series may be and still
    count as continuous: one step for process-log signals, the staleness
    window for scraped ones.
    """
    from_log = event_signals(log, window_s, step_s).unionByName(rate_signals(log, window_s)).withColumn("max_gap_s", F.lit(step_s))
    scraped = scraped_signals(samples, window_s).withColumn("max_gap_s", F.lit(max(staleness_s, step_s)))
    return from_log.unionByName(scraped).select(*SERIES_COLUMNS)


def _holds(op, value, threshold):
    return (
        F.when(op == ">", value > threshold)
        .when(op == "<", value < threshold)
        .when(op == "<=", value <= threshold)
        .when(op == ">=", value >= threshold)
        .otherwise(F.lit(False))
    )


def sustained_alerts(series: DataFrame, rules: DataFrame, step_s: int = 60) -> DataFrame:
    """Episodes in which a rule's condition holds continuously for at least its hold time.

    Evaluations are continuous if they are no more than the series' ``max_gap_s``
    apart. Each day's evaluations of a series are cut into runs on their own; then runs
    that end one day and begin the next are put together, so that a long series is
    never one task's work. Rules are a fixed table of a few rows and are broadcast.
    """
    r = F.broadcast(rules.select("rule_id", "name", "signal", "op", "threshold", "hold_s", "severity"))
    ev = series.join(r, "signal").withColumn("firing", _holds(F.col("op"), F.col("value"), F.col("threshold")))
    keys = ["rule_id", "instance", "event_type"]
    about = [*keys, "name", "severity", "hold_s"]
    ev = ev.groupBy(*about, F.floor(F.unix_seconds("ts") / T.DAY_S).alias("day"), "ts").agg(
        F.bool_or("firing").alias("firing"), F.greatest(F.max("max_gap_s"), F.lit(step_s)).alias("gap")
    )
    by_day = Window.partitionBy(*keys, "day").orderBy("ts")
    before = F.lag(F.struct("ts", "firing")).over(by_day)
    apart = F.unix_seconds("ts") - F.unix_seconds(before["ts"]) > F.col("gap")
    new_run = (before.isNull() | (before["firing"] != F.col("firing")) | apart).cast("int")
    ev = ev.select("*", new_run.alias("new"), before.isNull().alias("opens"), F.lead("ts").over(by_day).isNull().alias("closes"))
    ev = ev.withColumn("run", F.sum("new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    runs = ev.where("firing").groupBy(*about, "day", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("evaluations"), F.max("gap").alias("gap"),
        F.bool_or("opens").alias("opens"), F.bool_or("closes").alias("closes"),
    )
    # at most two runs a day touch its ends
    over_days = Window.partitionBy(*keys).orderBy("start_ts")
    last = F.lag(F.struct("end_ts", "closes")).over(over_days)
    goes_on = F.col("opens") & last["closes"] & (F.unix_seconds("start_ts") - F.unix_seconds(last["end_ts"]) <= F.col("gap"))
    edges = runs.where("opens or closes").withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    edges = edges.withColumn("episode", F.sum("new").over(over_days.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(*about, "episode").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("evaluations").alias("evaluations"))
    columns = [*about, "start_ts", "end_ts", "evaluations"]
    episodes = runs.where("not (opens or closes)").select(*columns).union(joined.select(*columns))
    episodes = episodes.withColumn("held_s", F.unix_seconds("end_ts") - F.unix_seconds("start_ts"))
    return episodes.filter(F.col("held_s") >= F.col("hold_s")).select(
        "rule_id", "name", "severity", "instance", "event_type", "start_ts", "end_ts", "held_s", "evaluations"
    )


# Inhibition: an episode of the source rule hides an overlapping episode of the
# target rule for the same event type ("all failing" hides "high failure").
INHIBIT_BY_NAME = (("all_events_failing", "high_failure_rate"),)


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Drop inhibited episodes, then group the rest by name, event type and severity.

    Inhibition is an equi-join on the shared labels plus an interval-overlap
    filter, written as a left anti join.
    """
    a = alerts.alias("a")
    pairs = alerts.sparkSession.createDataFrame(list(INHIBIT_BY_NAME), "src string, dst string")
    sources = alerts.join(F.broadcast(pairs), alerts["name"] == pairs["src"]).select(
        F.col("dst").alias("name"), "event_type", F.col("start_ts").alias("s_start"), F.col("end_ts").alias("s_end")
    )
    critical = alerts.filter(F.col("severity") == "critical").select(
        "name", "event_type", "instance", F.col("start_ts").alias("c_start"), F.col("end_ts").alias("c_end")
    )
    overlap1 = (F.col("a.start_ts") <= F.col("s.s_end")) & (F.col("s.s_start") <= F.col("a.end_ts"))
    kept = a.join(
        sources.alias("s"), (F.col("a.name") == F.col("s.name")) & (F.col("a.event_type") == F.col("s.event_type")) & overlap1, "left_anti"
    )
    overlap2 = (F.col("k.start_ts") <= F.col("c.c_end")) & (F.col("c.c_start") <= F.col("k.end_ts"))
    kept = kept.alias("k").join(
        critical.alias("c"),
        (F.col("k.name") == F.col("c.name"))
        & (F.col("k.event_type") == F.col("c.event_type"))
        & (F.col("k.instance") == F.col("c.instance"))
        & (F.col("k.severity") == "warning")
        & overlap2,
        "left_anti",
    )
    return kept.groupBy("name", "event_type", "severity").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("instance").alias("instances"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
        F.sum("held_s").alias("total_held_s"),
    )

"""Time-series analytics over the writer's process log and scraped metrics.

Windows are epoch-aligned and half-open, ``[start, start + W)``. Rates are an
increase divided by the window length, with no extrapolation to the window
edges. Counters (names ending ``_total``, ``_bucket``, ``_sum``, ``_count``)
reset to zero when a writer restarts; an increase is the later sample minus the
earlier one, or the later sample alone after a drop.

Ordered logic (counter increases, gaps between samples) uses
:func:`consecutive_pairs`, which never puts a whole series in one task: pairs
inside a time bucket come from a window partitioned by (series, bucket), and
the pair that crosses a bucket edge comes from a second, tiny pass over each
bucket's first and last sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTER_PATTERN = r"(_total|_bucket|_sum|_count)$"
EVENT_TYPES = ("Deposited", "Redeemed", "SharePriceChanged", "AtomCreated", "TripleCreated")
PAIR_BUCKET_S = 3_600  # time bucket for ordered pair logic; bounds one task's share of a series

# database operations implied by one processed event of each type
OPERATIONS = {
    "Deposited": ("position_update", "vault_aggregation", "term_aggregation"),
    "Redeemed": ("position_update", "vault_aggregation", "term_aggregation"),
    "SharePriceChanged": ("vault_update", "term_aggregation"),
    "AtomCreated": ("term_initialization",),
    "TripleCreated": ("term_initialization",),
}

# latency histogram upper bounds in seconds, as their label text
LATENCY_BOUNDS = ("0.001", "0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "10", "+Inf")


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def label(labels: str | Column, key: str) -> Column:
    """Value of one key in a 'k=v,k=v' label string, null when absent."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    v = F.regexp_extract(labels, rf"(?:^|,){key}=([^,]*)", 1)
    return F.when(v != "", v)


def sorted_labels(labels: str | Column) -> Column:
    labels = F.col(labels) if isinstance(labels, str) else labels
    return F.array_join(F.array_sort(F.split(labels, ",")), ",")


def consecutive_pairs(df: DataFrame, keys: list[str], ts: str, values: list[str], bucket_s: int = PAIR_BUCKET_S) -> DataFrame:
    """Every pair of consecutive rows (by ``ts``) within ``keys``.

    Returns ``keys``, ``prev_ts``, ``ts`` and ``prev_<v>``, ``<v>`` for each
    value column.
    """
    b = df.withColumn("_bucket", F.floor(F.unix_micros(ts) / F.lit(bucket_s * 1_000_000)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    inner = b.select(
        *keys,
        F.lag(ts).over(w).alias("prev_ts"),
        F.col(ts),
        *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
        *values,
    ).filter(F.col("prev_ts").isNotNull())
    row = F.struct(F.col(ts).alias("t"), *[F.col(v).alias(v) for v in values])
    ends = b.groupBy(*keys, "_bucket").agg(F.min_by(row, ts).alias("first"), F.max_by(row, ts).alias("last"))
    w2 = Window.partitionBy(*keys).orderBy("_bucket")
    edge = ends.select(*keys, "first", F.lag("last").over(w2).alias("prev")).filter(F.col("prev").isNotNull())
    edge = edge.select(
        *keys,
        F.col("prev.t").alias("prev_ts"),
        F.col("first.t").alias(ts),
        *[F.col(f"prev.{v}").alias(f"prev_{v}") for v in values],
        *[F.col(f"first.{v}").alias(v) for v in values],
    )
    return inner.unionByName(edge)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with copies (same metric, labels and ts) removed."""
    return samples.dropDuplicates(["metric", "labels", "ts"])


def counter_steps(samples: DataFrame) -> DataFrame:
    """Consecutive samples of every counter, with the ``increase`` between them, allowing for resets."""
    c = distinct_samples(samples).filter(F.col("metric").rlike(COUNTER_PATTERN))
    pairs = consecutive_pairs(c, ["metric", "labels"], "ts", ["value"])
    delta = F.when(F.col("value") < F.col("prev_value"), F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    return pairs.withColumn("increase", delta)


def counter_increases(samples: DataFrame, window_s: int) -> DataFrame:
    """Per counter series and window: the increase.

    A pair of consecutive samples belongs to the window of its later sample.
    """
    return counter_steps(samples).groupBy(window_start("ts", window_s).alias("window_start"), "metric", "labels").agg(
        F.sum("increase").alias("increase")
    )


def counter_rate(samples: DataFrame, window_s: int = 3600) -> DataFrame:
    inc = counter_increases(samples, window_s)
    return inc.select(
        "window_start",
        "metric",
        sorted_labels("labels").alias("series"),
        "increase",
        (F.col("increase") / F.lit(float(window_s))).alias("rate"),
    )


def operation_rates(log: DataFrame, window_s: int = 300) -> DataFrame:
    ops = None
    for etype, names in OPERATIONS.items():
        arr = F.array(*[F.lit(n) for n in names])
        ops = F.when(F.col("event_type") == etype, arr) if ops is None else ops.when(F.col("event_type") == etype, arr)
    x = log.filter(F.col("ok")).select(
        window_start("ts", window_s).alias("window_start"), "event_type", F.explode(ops).alias("operation")
    )
    return x.groupBy("window_start", "event_type", "operation").agg(F.count(F.lit(1)).alias("count")).select(
        "window_start", "event_type", "operation", "count", (F.col("count") / F.lit(float(window_s))).alias("rate")
    )


def window_grid(df: DataFrame, window_s: int, ts: str = "ts") -> DataFrame:
    """Every window from the one holding the earliest ``ts`` to the one holding the latest.

    The grid grows with the time span, not the data, so it is small.
    """
    bounds = df.agg(window_start(F.min(ts), window_s).alias("lo"), window_start(F.max(ts), window_s).alias("hi"))
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(secs=F.lit(window_s)))).alias("window_start")
    ).filter(F.col("window_start").isNotNull())


def outcome_rates(log: DataFrame, window_s: int = 300) -> DataFrame:
    counts = (
        log.filter(F.col("event_type").isin(*EVENT_TYPES))
        .groupBy(window_start("ts", window_s).alias("window_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(~F.col("ok")).alias("failed"), F.count_if("ok").alias("okc"))
    )
    types = F.array(*[F.lit(t) for t in EVENT_TYPES])
    grid = window_grid(log, window_s).select("window_start", F.explode(types).alias("event_type"))
    j = grid.join(counts, ["window_start", "event_type"], "left")
    events = F.coalesce("events", F.lit(0)).cast("bigint")
    def pct(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c) * 100.0, F.col("events")), F.lit(0.0))

    return j.select("window_start", "event_type", events.alias("events"), pct("failed").alias("failure_pct"), pct("okc").alias("success_pct"))


def event_mix(log: DataFrame, window_s: int = 300) -> DataFrame:
    counts = log.groupBy(window_start("ts", window_s).alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    total = F.sum("events").over(Window.partitionBy("window_start"))
    return counts.select("window_start", "event_type", "events", (F.col("events") * 100.0 / total).alias("pct"))


def latency_histogram(log: DataFrame, column: str = "duration_s", bounds: tuple[str, ...] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative ``le`` buckets per event type in one pass, plus count and sum."""
    aggs = [
        (F.count(F.lit(1)) if b == "+Inf" else F.count_if(F.col(column) <= float(b))).cast("bigint").alias(f"b{i}")
        for i, b in enumerate(bounds)
    ]
    per_type = log.groupBy("event_type").agg(
        *aggs, F.count(F.lit(1)).alias("total_count"), F.sum(column).alias("total_seconds")
    )
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("cumulative")) for i, b in enumerate(bounds)])
    return per_type.select("event_type", F.explode(buckets).alias("b"), "total_count", "total_seconds").select(
        "event_type", "b.le", "b.cumulative", "total_count", "total_seconds"
    )


def _le_value(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.cast("double"))


def histogram_quantiles(buckets: DataFrame, group: list[str], qs: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Quantiles interpolated within cumulative buckets (columns ``le``, ``count``).

    Each group holds only its few bounds, so the sort and scan run on a small
    array per group.
    """
    arr = buckets.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct(_le_value(F.col("le")).alias("le"), F.col("count").alias("c")))).alias("b")
    )
    total = F.try_element_at(F.filter("b", lambda x: x["le"] == float("inf")), F.lit(1))["c"]
    with_prev = F.transform(
        "b",
        lambda x, i: F.struct(
            x["le"].alias("le"),
            x["c"].alias("c"),
            F.when(i == 0, F.lit(0.0)).otherwise(F.col("b")[i - 1]["le"]).alias("pl"),
            F.when(i == 0, F.lit(0.0)).otherwise(F.col("b")[i - 1]["c"]).alias("pc"),
        ),
    )
    finite_max = F.array_max(F.transform(F.filter("b", lambda x: x["le"] != float("inf")), lambda x: x["le"]))
    rows = []
    for q in qs:
        rank = F.lit(q) * F.col("total")
        hit = F.try_element_at(F.filter("wp", lambda x: x["c"] >= rank), F.lit(1))
        value = F.when(hit["le"] == float("inf"), F.col("finite_max")).otherwise(
            hit["pl"] + (hit["le"] - hit["pl"]) * (rank - hit["pc"]) / (hit["c"] - hit["pc"])
        )
        rows.append(F.struct(F.lit(q).alias("q"), value.alias("value")))
    staged = arr.select(*group, total.alias("total"), with_prev.alias("wp"), finite_max.alias("finite_max"))
    return (
        staged.filter(F.col("total") > 0)
        .select(*group, F.explode(F.array(*rows)).alias("r"))
        .select(*group, "r.q", "r.value")
    )


def latency_quantiles(samples: DataFrame, window_s: int = 3600) -> DataFrame:
    """p50/p95/p99 of event and cascade time per window from scraped histograms."""
    inc = counter_increases(samples.filter(F.col("metric").isin("event_seconds_bucket", "cascade_seconds_bucket")), window_s)
    hist = F.regexp_replace("metric", "_bucket$", "")
    per_le = inc.groupBy("window_start", hist.alias("histogram"), label("labels", "le").alias("le")).agg(
        F.sum("increase").alias("count")
    )
    return histogram_quantiles(per_le.filter(F.col("le").isNotNull()), ["window_start", "histogram"])


def latency_summary(log: DataFrame, window_s: int = 300) -> DataFrame:
    agg = log.groupBy(window_start("ts", window_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("duration_s").alias("md"),
        F.avg("cascade_s").alias("mc"),
        F.sum("cascade_s").alias("sc"),
        F.sum("duration_s").alias("sd"),
        F.count_if(F.col("duration_s") <= 1.0).alias("w1"),
    )
    j = window_grid(log, window_s).join(agg, "window_start", "left")
    z = F.lit(0.0)
    return j.select(
        "window_start",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("md", z).alias("mean_duration_s"),
        F.coalesce("mc", z).alias("mean_cascade_s"),
        F.coalesce(F.try_divide(F.col("sc") * 100.0, F.col("sd")), z).alias("cascade_overhead_pct"),
        F.coalesce(F.try_divide(F.col("w1") * 100.0, F.col("events")), z).alias("within_1s_pct"),
    )


def minute_counts(log: DataFrame) -> DataFrame:
    """Events per minute over the full minute grid, 0 for idle minutes."""
    counts = log.groupBy(window_start("ts", 60).alias("minute_start")).agg(F.count(F.lit(1)).alias("events"))
    grid = window_grid(log, 60).withColumnRenamed("window_start", "minute_start")
    return grid.join(counts, "minute_start", "left").select("minute_start", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def minute_counts_by_type(log: DataFrame) -> DataFrame:
    """Events per minute for each known event type, 0 for idle minutes."""
    counts = log.groupBy(window_start("ts", 60).alias("minute_start"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    types = F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])).alias("event_type")
    grid = window_grid(log, 60).select(F.col("window_start").alias("minute_start"), types)
    joined = grid.join(counts, ["minute_start", "event_type"], "left")
    return joined.select("minute_start", "event_type", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


DAY_S = 86_400


def _day(minute: str) -> Column:
    return F.floor(F.unix_seconds(minute) / DAY_S)


def days_with_hour_before(minutes: DataFrame) -> DataFrame:
    """Each day's minutes with a copy of the last hour of the day before (``carried``).

    Windows that look back at most an hour can then run day by day, in parallel.
    """
    day = _day("minute_start")
    late = F.unix_seconds("minute_start") % DAY_S >= DAY_S - 3600
    copies = F.when(late, F.array(day, day + 1)).otherwise(F.array(day))
    return minutes.select("*", F.explode(copies).alias("day")).withColumn("carried", F.col("day") != day)


def throughput_peaks(log: DataFrame) -> DataFrame:
    """Per minute: rate, trailing one-hour peak and lifetime average.

    Days are worked on apart. What lies before a day comes in as one total per day.
    """
    minutes = minute_counts(log)
    days = minutes.groupBy(_day("minute_start").alias("day"), F.lit(0).alias("all")).agg(F.sum("events").alias("n"), F.count("*").alias("minutes"))
    before = Window.partitionBy("all").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "minutes")])
    w = Window.partitionBy("day").orderBy("minute_start")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    own = ~F.col("carried")
    rows = days_with_hour_before(minutes).select(
        "*",
        F.max(F.col("events") / 60.0).over(w.rowsBetween(-59, 0)).alias("peak_rate_1h"),
        F.sum(F.when(own, F.col("events")).otherwise(0)).over(so_far).alias("n_today"),
        F.count_if(own).over(so_far).alias("minutes_today"),
    )
    return rows.where(own).join(earlier, "day").select(
        "minute_start",
        "events",
        (F.col("events") / 60.0).alias("rate"),
        "peak_rate_1h",
        ((F.col("n_before") + F.col("n_today")) / (60.0 * (F.col("minutes_before") + F.col("minutes_today")))).alias("lifetime_avg_rate"),
    )


def with_hour_mean(minutes: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Minutes with ``hour_mean``, the mean of the 60 minutes before; null until there are as many."""
    before = Window.partitionBy(*keys, "day").orderBy("minute_start").rowsBetween(-60, -1)
    mean = F.when(F.count(F.lit(1)).over(before) == 60, F.avg("events").over(before))
    return days_with_hour_before(minutes).select("*", mean.alias("hour_mean")).where(~F.col("carried")).drop("day", "carried")


def rate_spikes(log: DataFrame) -> DataFrame:
    rows = with_hour_mean(minute_counts(log))
    return rows.where((F.col("hour_mean") > 0) & (F.col("events") > 2 * F.col("hour_mean"))).select("minute_start", "events", "hour_mean")


def silent_gaps(log: DataFrame, min_gap_s: float = 600.0) -> DataFrame:
    ts = log.select("ts").distinct().withColumn("_all", F.lit(1))
    pairs = consecutive_pairs(ts, ["_all"], "ts", [])
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    return pairs.select(F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_s")).filter(
        F.col("gap_s") > min_gap_s
    )


HEARTBEATS = ("up", "writer_healthy")


def down_samples(samples: DataFrame, max_gap_s: float = 600.0) -> DataFrame:
    hb = distinct_samples(samples).filter(F.col("metric").isin(*HEARTBEATS)).withColumn("instance", label("labels", "instance"))
    zero = hb.filter(F.col("value") == 0).select("instance", "metric", "ts", F.lit("zero").alias("kind"))
    per_series = hb.select("instance", "metric", "ts").distinct()
    pairs = consecutive_pairs(per_series, ["instance", "metric"], "ts", [])
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    absent = pairs.filter(gap > max_gap_s).select("instance", "metric", F.col("prev_ts").alias("ts"), F.lit("absent").alias("kind"))
    return zero.unionByName(absent)


def gauge_ratios(samples: DataFrame, ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """Per instance and exact ts, 100 * numerator / denominator for each named ratio."""
    metrics = sorted({m for pair in ratios.values() for m in pair})
    g = distinct_samples(samples).filter(F.col("metric").isin(*metrics))
    wide = g.groupBy(label("labels", "instance").alias("instance"), "ts").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics]
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("ratio"), F.col(num).alias("num"), F.col(den).alias("den"))
            for name, (num, den) in ratios.items()
        ]
    )
    x = wide.select("ts", "instance", F.explode(rows).alias("r"))
    return x.filter(F.col("r.num").isNotNull() & F.col("r.den").isNotNull() & (F.col("r.den") != 0)).select(
        "ts", "instance", "r.ratio", (F.col("r.num") * 100.0 / F.col("r.den")).alias("value")
    )


# utilisation ratios: name -> (numerator gauge, denominator gauge)
UTILISATION = {
    "conn_use_pct": ("db_connections_active", "db_connections_max"),
    "pool_use_pct": ("pool_connections_in_use", "pool_connections_size"),
}


def metric_ratios(samples: DataFrame) -> DataFrame:
    return gauge_ratios(samples, UTILISATION)


def db_counter_ratios(samples: DataFrame, window_s: int = 3600) -> DataFrame:
    names = ("db_blocks_hit_total", "db_blocks_read_total", "db_commits_total", "db_rollbacks_total")
    inc = counter_increases(samples.filter(F.col("metric").isin(*names)), window_s)
    wide = inc.groupBy(label("labels", "instance").alias("instance"), "window_start").agg(
        *[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("increase"))), F.lit(0.0)).alias(m) for m in names]
    )
    hit_den = F.col("db_blocks_hit_total") + F.col("db_blocks_read_total")
    rb_den = F.col("db_commits_total") + F.col("db_rollbacks_total")
    rows = F.array(
        F.struct(F.lit("cache_hit_pct").alias("ratio"), F.col("db_blocks_hit_total").alias("num"), hit_den.alias("den")),
        F.struct(F.lit("rollback_pct").alias("ratio"), F.col("db_rollbacks_total").alias("num"), rb_den.alias("den")),
    )
    x = wide.select("window_start", "instance", F.explode(rows).alias("r"))
    return x.filter(F.col("r.den") > 0).select(
        "window_start", "instance", "r.ratio", (F.col("r.num") * 100.0 / F.col("r.den")).alias("value")
    )


def stream_backlog(samples: DataFrame) -> DataFrame:
    s = distinct_samples(samples).withColumn("instance", label("labels", "instance")).withColumn("stream", label("labels", "stream"))
    consumed = s.filter(F.col("metric") == "stream_consumed_total")
    pairs = consecutive_pairs(consumed, ["instance", "stream"], "ts", ["value"])
    delta = F.when(F.col("value") < F.col("prev_value"), F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    inc = pairs.groupBy("instance", "stream").agg(F.sum(delta).alias("consumed"))
    keys = consumed.groupBy("instance", "stream").agg(F.max("ts").alias("last_sample_at"))
    latest = (
        s.filter(F.col("metric").isin("stream_lag", "stream_pending"))
        .groupBy("instance", "stream")
        .agg(
            F.max_by(F.when(F.col("metric") == "stream_lag", F.col("value")), F.when(F.col("metric") == "stream_lag", F.col("ts"))).alias("last_lag"),
            F.max_by(
                F.when(F.col("metric") == "stream_pending", F.col("value")), F.when(F.col("metric") == "stream_pending", F.col("ts"))
            ).alias("last_pending"),
        )
    )
    return keys.join(inc, ["instance", "stream"], "left").join(latest, ["instance", "stream"], "left").select(
        "instance", "stream", F.coalesce("consumed", F.lit(0.0)).alias("consumed"), "last_lag", "last_pending", "last_sample_at"
    )


def approx_latency_quantiles(log: DataFrame, qs: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per event type from mergeable sketches (rank error 1/accuracy)."""
    agg = log.groupBy("event_type").agg(F.percentile_approx("duration_s", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return agg.select("event_type", F.explode(pairs).alias("p")).select("event_type", F.col("p.q").alias("q"), F.col("p.value").alias("value"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

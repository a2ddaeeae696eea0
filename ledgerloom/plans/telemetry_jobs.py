"""Telemetry jobs over the process log and metric samples: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import alerts as A
from ledgerloom.operators import telemetry as T
from ledgerloom.sources.logs import latest_delivery
from ledgerloom.functions import columns as C
from ledgerloom.sources.tables import Tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).process_log


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).metric_samples


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.counter_rate(_samples(spark, data_dir), 3600)


def operation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.operation_rates(_log(spark, data_dir), 300)


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.outcome_rates(_log(spark, data_dir), 300)


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.event_mix(_log(spark, data_dir), 300)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.latency_histogram(_log(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.latency_quantiles(_samples(spark, data_dir), 3600)


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.latency_summary(_log(spark, data_dir), 300)


def throughput_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.throughput_peaks(_log(spark, data_dir))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rate_spikes(_log(spark, data_dir))


def silent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.silent_gaps(_log(spark, data_dir))


def down_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.down_samples(_samples(spark, data_dir))


def metric_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.metric_ratios(_samples(spark, data_dir))


def db_counter_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.db_counter_ratios(_samples(spark, data_dir), 3600)


def stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.stream_backlog(_samples(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_latency_quantiles(_log(spark, data_dir))


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct receivers per term from mergeable HyperLogLog sketches.

    A very popular term is aggregated on the map side first, so its sketch,
    not its rows, crosses the shuffle. A sketch takes as much room as its term has
    holders, up to 16,384 registers (an error below 1 %); a task sorts its rows when it
    has many terms, and then holds one sketch at a time.
    """
    d = latest_delivery(Tables(spark, data_dir).deposited_events, columns=["term_id", "receiver"])
    d = d.filter(C.account_valid("receiver"))
    return d.groupBy(C.normalize_term("term_id").alias("term_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(C.account_key("receiver"), F.lit(14))).cast("double").alias("holders")
    )


def telemetry_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded signal of the writers, their events and their databases."""
    samples = _samples(spark, data_dir).unionByName(Tables(spark, data_dir).database_samples)
    return A.recorded_series(_log(spark, data_dir), samples)


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sustained_alerts(telemetry_recording(spark, data_dir), Tables(spark, data_dir).alert_rules)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_digest(sustained_alerts(spark, data_dir))


def alert_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived series to alert episodes to the delivery digest, in one plan."""
    return alert_digest(spark, data_dir)


# Reference SQL (DuckDB dialect) over the same tables, registered as views by
# their names. Tests compare the Spark jobs with these statements.

EVENT_MIX_SQL = """
WITH c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, event_type, count(*) AS events
  FROM process_log GROUP BY ALL
)
SELECT window_start, event_type, events,
       100.0 * events / sum(events) OVER (PARTITION BY window_start) AS pct
FROM c
"""

OPERATION_RATES_SQL = """
WITH ops(event_type, operation) AS (VALUES
  ('Deposited', 'position_update'), ('Deposited', 'vault_aggregation'), ('Deposited', 'term_aggregation'),
  ('Redeemed', 'position_update'), ('Redeemed', 'vault_aggregation'), ('Redeemed', 'term_aggregation'),
  ('SharePriceChanged', 'vault_update'), ('SharePriceChanged', 'term_aggregation'),
  ('AtomCreated', 'term_initialization'), ('TripleCreated', 'term_initialization'))
SELECT to_timestamp(floor(epoch_us(p.ts) / 300000000) * 300) AS window_start, p.event_type, o.operation,
       count(*) AS count, count(*) / 300.0 AS rate
FROM process_log p JOIN ops o USING (event_type)
WHERE p.ok
GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = """
WITH b(le, ub) AS (VALUES ('0.001', 0.001), ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05),
  ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0), ('2.5', 2.5), ('5', 5.0), ('10', 10.0), ('+Inf', 'inf'::DOUBLE))
SELECT p.event_type, b.le, count(*) FILTER (WHERE p.duration_s <= b.ub) AS cumulative,
       count(*) AS total_count, sum(p.duration_s) AS total_seconds
FROM process_log p CROSS JOIN b
GROUP BY p.event_type, b.le
"""

SILENT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT ts FROM process_log),
p AS (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 600
"""

LATENCY_SUMMARY_SQL = """
WITH w AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, *
  FROM process_log
),
g AS (
  SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 300 SECOND)) AS window_start FROM w
),
a AS (
  SELECT window_start, count(*) AS events, avg(duration_s) AS md, avg(cascade_s) AS mc,
         sum(cascade_s) AS sc, sum(duration_s) AS sd, count(*) FILTER (WHERE duration_s <= 1) AS w1
  FROM w GROUP BY window_start
)
SELECT g.window_start, coalesce(a.events, 0) AS events, coalesce(a.md, 0) AS mean_duration_s,
       coalesce(a.mc, 0) AS mean_cascade_s,
       coalesce(CASE WHEN a.sd <> 0 THEN 100.0 * a.sc / a.sd END, 0) AS cascade_overhead_pct,
       coalesce(100.0 * a.w1 / nullif(a.events, 0), 0) AS within_1s_pct
FROM g LEFT JOIN a USING (window_start)
"""

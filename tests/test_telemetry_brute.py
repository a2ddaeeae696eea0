"""Telemetry jobs against plain-pandas versions of the same rules over the sf0.01 tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from ledgerloom.plans import telemetry_jobs as T
from ledgerloom.sources.logs import LedgerLogs


@pytest.fixture(scope="module")
def samples(sf_dir):
    s = pd.read_parquet(os.path.join(sf_dir, "metric_samples.parquet")).drop_duplicates(["metric", "labels", "ts"])
    s["ts"] = s["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    return s


@pytest.fixture(scope="module")
def log(sf_dir):
    p = pd.read_parquet(os.path.join(sf_dir, "process_log.parquet"))
    p["ts"] = p["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    return p


def increases(samples, window_s):
    c = samples[samples.metric.str.contains(r"(_total|_bucket|_sum|_count)$")].sort_values("ts")
    c = c.assign(prev=c.groupby(["metric", "labels"]).value.shift())
    c = c[c.prev.notna()]
    c = c.assign(d=np.where(c.value < c.prev, c.value, c.value - c.prev), w=c.ts.dt.floor(f"{window_s}s"))
    return c.groupby(["w", "metric", "labels"], as_index=False).d.sum()


def test_counter_rate(spark, sf_dir, samples):
    inc = increases(samples, 3600)
    want = [(r.w.to_pydatetime(), r.metric, r.labels, r.d, r.d / 3600) for r in inc.itertuples()]
    _, got = spark_rows(T.counter_rate(spark, sf_dir))
    assert_same_rows(got, want)


def test_latency_quantiles(spark, sf_dir, samples):
    inc = increases(samples[samples.metric.isin(["event_seconds_bucket", "cascade_seconds_bucket"])], 3600)
    inc["le"] = inc.labels.str.extract(r"(?:^|,)le=([^,]*)")[0]
    inc["h"] = inc.metric.str.replace("_bucket", "", regex=False)
    want = []
    for (w, h), g in inc.groupby(["w", "h"]):
        per = g.groupby("le").d.sum()
        bounds = sorted(per.index, key=lambda x: float("inf") if x == "+Inf" else float(x))
        total = per.get("+Inf", 0)
        if not total:
            continue
        finite = [float(b) for b in bounds if b != "+Inf"]
        for q in (0.5, 0.95, 0.99):
            rank = q * total
            lo, clo = 0.0, 0.0
            for b in bounds:
                if per[b] >= rank:
                    v = max(finite) if b == "+Inf" else lo + (float(b) - lo) * (rank - clo) / (per[b] - clo)
                    break
                lo, clo = float(b), per[b]
            want.append((w.to_pydatetime(), h, q, v))
    _, got = spark_rows(T.latency_quantiles(spark, sf_dir))
    assert_same_rows(got, want, rel=1e-7)


def test_minute_rates(spark, sf_dir, log):
    m = log.ts.dt.floor("60s").value_counts()
    grid = pd.date_range(m.index.min(), m.index.max(), freq="60s")
    ev = m.reindex(grid, fill_value=0).astype(float)
    rate = ev / 60
    peak = rate.rolling(60, min_periods=1).max()
    life = ev.cumsum() / (60 * np.arange(1, len(ev) + 1))
    want = [(t.to_pydatetime(), int(e), r, p, l) for t, e, r, p, l in zip(grid, ev, rate, peak, life)]
    _, got = spark_rows(T.throughput_peaks(spark, sf_dir))
    assert_same_rows(got, want, rel=1e-7)
    mean = ev.shift(1).rolling(60, min_periods=60).mean()
    spikes = [(t.to_pydatetime(), int(e), mm) for t, e, mm in zip(grid, ev, mean) if mm == mm and mm > 0 and e > 2 * mm]
    _, got = spark_rows(T.rate_spikes(spark, sf_dir))
    assert_same_rows(got, spikes, rel=1e-7)


def test_outcome_rates_grid(spark, sf_dir, log):
    types = ["Deposited", "Redeemed", "SharePriceChanged", "AtomCreated", "TripleCreated"]
    w = log.ts.dt.floor("300s")
    grid = pd.date_range(w.min(), w.max(), freq="300s")
    k = log.assign(w=w)[log.event_type.isin(types)]
    agg = k.groupby(["w", "event_type"]).agg(n=("ok", "size"), good=("ok", "sum"))
    want = []
    for t in grid:
        for et in types:
            n, good = (agg.loc[(t, et)].n, agg.loc[(t, et)].good) if (t, et) in agg.index else (0, 0)
            want.append((t.to_pydatetime(), et, int(n), 100.0 * (n - good) / n if n else 0.0, 100.0 * good / n if n else 0.0))
    _, got = spark_rows(T.outcome_rates(spark, sf_dir))
    assert_same_rows(got, want, rel=1e-9)


def test_holders_are_counted_in_sketches_that_grow_with_them(spark, small_dir):
    got = T.approx_distinct_holders(spark, small_dir)
    # a fixed-size buffer for every term would fill a task's memory
    assert "ObjectHashAggregate" in got._jdf.queryExecution().executedPlan().toString()
    logs = LedgerLogs.read(spark, small_dir).deposits.groupBy("term_id").agg(F.count_distinct("receiver_key").alias("n"))
    assert got.count() and got.join(logs, "term_id").where("abs(holders - n) > 0.05 * n").count() == 0

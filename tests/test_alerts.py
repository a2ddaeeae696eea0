"""Sustained-condition episodes, hold times and inhibition on made-up series."""

import datetime as dt
import random

from ledgerloom.operators import alerts as A

RULES = "rule_id int, name string, signal string, op string, threshold double, hold_s int, severity string"
SERIES = "ts timestamp, signal string, instance string, event_type string, value double, max_gap_s int"
LOG = "log_id bigint, ts timestamp, stream string, event_type string, ok boolean, duration_s double, cascade_s double"
T0 = dt.datetime(2026, 6, 1)


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def test_episodes_hold_and_inhibition(spark):
    rules = spark.createDataFrame(
        [(1, "all_events_failing", "failure_pct", ">", 95.0, 120, "critical"),
         (2, "high_failure_rate", "failure_pct", ">", 5.0, 300, "warning"),
         (12, "writer_down", "up", "<", 1.0, 120, "critical")],
        RULES,
    )
    rows = []
    # failing 100% for minutes 0..6, then 10% for minutes 7..12, then fine
    rows += [(at(m), "failure_pct", "", "Deposited", 100.0, 60) for m in range(0, 7)]
    rows += [(at(m), "failure_pct", "", "Deposited", 10.0, 60) for m in range(7, 13)]
    rows += [(at(m), "failure_pct", "", "Deposited", 0.0, 60) for m in range(13, 20)]
    # a short spike that does not hold: 100% at minutes 30 and 31 only
    rows += [(at(30), "failure_pct", "", "Redeemed", 100.0, 60), (at(31), "failure_pct", "", "Redeemed", 100.0, 60)]
    # scraped heartbeat every 30 minutes, down for two scrapes
    rows += [(at(m), "up", "w1", "", v, 3600) for m, v in ((0, 1.0), (30, 0.0), (60, 0.0), (90, 1.0))]
    series = spark.createDataFrame(rows, SERIES)
    ep = {(r.name, r.event_type, r.instance): (r.start_ts, r.end_ts, r.held_s) for r in A.sustained_alerts(series, rules).collect()}
    assert ep[("all_events_failing", "Deposited", "")] == (at(0), at(6), 360)
    assert ep[("high_failure_rate", "Deposited", "")] == (at(0), at(12), 720)
    assert ep[("writer_down", "", "w1")] == (at(30), at(60), 1800)
    assert ("all_events_failing", "Redeemed", "") not in ep  # held 60 s < 120 s
    digest = {(r.name, r.event_type): r.episodes for r in A.alert_digest(A.sustained_alerts(series, rules)).collect()}
    # the all-failing episode overlaps the high-failure one for the same type and hides it
    assert digest == {("all_events_failing", "Deposited"): 1, ("writer_down", ""): 1}


def test_episodes_over_midnight_equal_plain_ones(spark):
    # made-up evaluations over four days with gaps, for two series
    rng = random.Random(4)
    rule = (1, "high", "x", ">", 0.5, 600, "warning")
    rows, want = [], []
    for instance in ("a", "b"):
        minutes = sorted(rng.sample(range(4 * 1440), 5500))
        minutes = [m for m in minutes if instance == "a" or not 1300 < m < 3000]
        firing = {m: (m // 173) % 3 > 0 for m in minutes}
        rows += [(at(m), "x", instance, "", float(firing[m]), 120) for m in minutes]
        run = []
        for m, after in zip(minutes, [*minutes[1:], 10**9]):
            run = run + [m] if firing[m] else []
            if run and (after - m > 2 or not firing[after]):
                if run[-1] - run[0] >= 10:
                    want.append((instance, at(run[0]), at(run[-1]), len(run)))
                run = []
    got = A.sustained_alerts(spark.createDataFrame(rows, SERIES), spark.createDataFrame([rule], RULES)).collect()
    assert sorted((r.instance, r.start_ts, r.end_ts, r.evaluations) for r in got) == sorted(want)
    assert any(s.date() != e.date() for _, s, e, _ in want)


def test_rules_judge_each_event_type(spark):
    # made-up log of three hours: deposits every minute, slow ones in the second hour; redeems stop after the first
    log = [(m, at(m), "s", "Deposited", True, 9.0 if 60 <= m < 120 else 0.1, 0.05) for m in range(180)]
    log += [(1000 + m, at(m), "s", "Redeemed", True, 0.1, 0.05) for m in range(60)]
    rules = [(3, "slow_events", "event_p95_s", ">", 5.0, 300, "warning"), (5, "no_events", "event_rate", "<=", 0.0, 600, "critical")]
    series = A.recorded_series(spark.createDataFrame(log, LOG), spark.createDataFrame([], "ts timestamp, metric string, labels string, value double"))
    got = {(r.name, r.event_type): (r.start_ts, r.end_ts) for r in A.sustained_alerts(series, spark.createDataFrame(rules, RULES)).collect()}
    assert got.pop(("no_events", "Redeemed")) == (at(65), at(180))
    assert got.pop(("slow_events", "Deposited")) == (at(61), at(124))
    assert set(got) == {("no_events", t) for t in ("AtomCreated", "TripleCreated", "SharePriceChanged")}


def test_spikes_need_a_full_hour_before(spark):
    # made-up log: one event a minute, five in minute 30 and in minute 70
    minutes = [m for m in range(75) for _ in range(5 if m in (30, 70) else 1)]
    log = spark.createDataFrame(
        [(i, at(m), "s", "Deposited", True, 0.1, 0.05) for i, m in enumerate(minutes)],
        LOG,
    )
    samples = spark.createDataFrame([], "ts timestamp, metric string, labels string, value double")
    got = [r.value for r in A.recorded_series(log, samples).where("signal = 'rate_to_hour_mean'").orderBy("ts").collect()]
    assert len(got) == 15  # minutes 60 to 74
    assert max(got) == got[10] == 5 / (64 / 60)

"""Lookups that prune the scan give the same rows as filtering the fully deduplicated log."""

from frames import assert_same_rows, spark_rows
from ledgerloom.plans import ledger_jobs as L
from ledgerloom.sources.tables import Tables


def test_event_history_pushdown_is_exact(spark, sf_dir):
    t = Tables(spark, sf_dir)
    term = L.busiest_term(t)
    cols, got = spark_rows(L.event_history_for(t, term, first_block=21_000_000))
    full = L.money_event_log(t).filter((L.F.col("term_id") == term) & (L.F.col("block_number") >= 21_000_000))
    _, want = spark_rows(full.select(*cols))
    assert len(got) > 0
    assert_same_rows(got, want)
    plan = L.event_history_for(t, term)._jdf.queryExecution().executedPlan().toString()
    assert "In(term_id" in plan or "term_id IN" in plan

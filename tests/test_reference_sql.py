"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from frames import assert_same_rows, duckdb_rows, spark_rows
from ledgerloom.plans import ingest_jobs as G
from ledgerloom.plans import ledger_jobs as L
from ledgerloom.plans import telemetry_jobs as T

CASES = [
    ("vault_price_state", L.vault_price_state, L.VAULT_PRICE_STATE_SQL),
    ("stream_read_counts", G.stream_read_counts, G.STREAM_READ_COUNTS_SQL),
    ("normalize_event_keys", G.normalize_event_keys, G.NORMALIZE_EVENT_KEYS_SQL),
    ("cast_amounts", G.cast_amounts, G.CAST_AMOUNTS_SQL),
    ("generic_event_log", G.generic_event_log, G.GENERIC_EVENT_LOG_SQL),
    ("event_mix", T.event_mix, T.EVENT_MIX_SQL),
    ("operation_rates", T.operation_rates, T.OPERATION_RATES_SQL),
    ("latency_histogram", T.latency_histogram, T.LATENCY_HISTOGRAM_SQL),
    ("silent_gaps", T.silent_gaps, T.SILENT_GAPS_SQL),
    ("latency_summary", T.latency_summary, T.LATENCY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    cols, got = spark_rows(job(spark, sf_dir))
    want = duckdb_rows(sql, sf_dir, cols)
    assert_same_rows(got, want)

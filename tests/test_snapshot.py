"""The full rebuild publishes every table, reports failures and goes on, and is repeatable."""

import tempfile

from frames import assert_same_rows, spark_rows
from ledgerloom.plans import snapshot, storage
from ledgerloom.plans.ledger import DERIVED_TABLES
from ledgerloom.sources.logs import LedgerLogs


def test_rebuild_publishes_and_repeats(spark, small_dir):
    logs = LedgerLogs.read(spark, small_dir)
    a = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.table_name: r for r in snapshot.rebuild(spark, logs, a).collect()}
    assert list(report) == list(DERIVED_TABLES)
    assert all(r.status == "success" for r in report.values())
    snapshot.rebuild(spark, logs, b)
    for t in DERIVED_TABLES:
        first = storage.read_table(spark, a, t)
        assert first.count() == report[t].row_count
        cols, x = spark_rows(first)
        _, y = spark_rows(storage.read_table(spark, b, t).select(*cols))
        assert_same_rows(x, y)


def test_rebuild_reports_a_failed_table_and_continues(spark, small_dir):
    logs = LedgerLogs.read(spark, small_dir)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made up for the test: a table name with no definition fails on its own
    report = {r.table_name: r.status for r in snapshot.rebuild(spark, logs, out, tables=("position", "no_such_table", "vault")).collect()}
    assert report == {"position": "success", "no_such_table": "error", "vault": "success"}

"""Full rebuild of the nine derived ledger tables, in dependency order.

Each table is written as a new version and published only after all of its
files are committed. Later tables read the versions just written rather than
recomputing their inputs, which also cuts the lineage between steps. A failed
table is reported and the rebuild continues with the next one; tables that
depend on a failed one fall back to computing their input from the logs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import storage
from ledgerloom.plans.ledger import DERIVED_TABLES, LedgerModel
from ledgerloom.sources.logs import LedgerLogs

REPORT_SCHEMA = "table_name string, row_count bigint, status string, error_message string, duration_seconds double"


def rebuild(spark: SparkSession, logs: LedgerLogs, out_root: str, tables: tuple[str, ...] = DERIVED_TABLES) -> DataFrame:
    """Rebuild ``tables`` under ``out_root``; returns one status row per table."""
    model = LedgerModel(logs)
    report = []
    for name in tables:
        started = time.monotonic()
        try:
            storage.write_table(spark, model.table(name), out_root, name)
            stored = storage.read_table(spark, out_root, name)
            # later tables read the stored version instead of recomputing it
            model.__dict__[name] = stored
            count = stored.count()
            report.append((name, count, "success", None, time.monotonic() - started))
        except Exception as exc:  # report the failed table and go on with the next one
            report.append((name, None, "error", str(exc), time.monotonic() - started))
    return spark.createDataFrame(report, REPORT_SCHEMA)

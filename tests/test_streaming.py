"""Streamed state equals a full rebuild, for any split, order and repetition, and after a restart."""

import os
import shutil
import tempfile
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import ATOM, BOB, DEPOSIT, PRICE, REDEEM, TRIPLE, atom, deposit, price, redeem, triple
from frames import assert_same_rows, spark_rows
from ledgerloom.plans import ingest_jobs, storage
from ledgerloom.plans.ingest_jobs import upsert_log
from ledgerloom.plans.ledger import DERIVED_TABLES, LedgerModel
from ledgerloom.sources.logs import LedgerLogs, merge_deliveries
from ledgerloom.sources.tables import BY_SIZE, LOG_TABLES, read_stream
from ledgerloom.streaming.ledger_state import LedgerState

LOGS = LOG_TABLES[:5]


def make_split_dir(src: str) -> str:
    """Stored logs plus the stream entries cut into shuffled chunks, one chunk delivered twice."""
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in LOG_TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(d, f"{t}.parquet"))
    entries = pq.read_table(os.path.join(src, "stream_entries.parquet"))
    n = entries.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)  # a fixed shuffle
    shuffled = entries.take(pa.array(order))
    half = n // 2
    chunks = [shuffled.slice(0, half), shuffled.slice(half, n - half), shuffled.slice(0, half)]
    for i, c in enumerate(chunks):
        pq.write_table(c, os.path.join(d, f"stream_entries-{i}.parquet"))
        os.utime(os.path.join(d, f"stream_entries-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return d


def assert_equals_rebuild(ledger, truth, tables=DERIVED_TABLES):
    for t in tables:
        cols, got = spark_rows(ledger.table(t))
        _, want = spark_rows(truth.table(t).select(*cols))
        assert_same_rows(got, want)


def stored_logs(spark, deposits, redeems=()):
    """A folder-like object with small logs, made up for the tests."""
    logs = {
        "deposited_events": spark.createDataFrame(deposits, DEPOSIT),
        "redeemed_events": spark.createDataFrame(list(redeems), REDEEM),
        "share_price_changed_events": spark.createDataFrame([price("p1", 1000, term="0x0a")], PRICE),
        "atom_created_events": spark.createDataFrame([atom("a1", 999, "0x0a")], ATOM),
        "triple_created_events": spark.createDataFrame([triple("t1", 999, "0x01", "0x0a", "0x0b", "0x0c")], TRIPLE),
    }
    return SimpleNamespace(spark=spark, **logs), logs


def test_corrected_and_late_events_equal_a_rebuild(spark):
    base, logs = stored_logs(spark, [deposit("d1", 1000, 10), deposit("d2", 1002, 30), deposit("d3", 1003, 5, receiver=BOB, term="0x0a")])
    ledger = LedgerState(tempfile.mkdtemp(prefix="run-", dir="/tmp"), base, buckets=4)
    batches = [
        {  # a late event, a replay, a holder who leaves and a new claim
            "deposited_events": [deposit("d4", 1001, 20), deposit("d1", 1000, 10, arrival=9)],
            "redeemed_events": [redeem("r1", 1005, 0, receiver=BOB, term="0x0a")],
            "triple_created_events": [triple("t2", 1004, "0x02", "0x0a", "0x0d", "0x0c")],
        },
        {  # a deposit moves to another account, and the claim is no longer valid
            "deposited_events": [deposit("d2", 1002, 7, receiver=BOB, arrival=20)],
            "triple_created_events": [triple("t2", 1004, "0x02", "0x0a", "0x0d", "0x0c", creator="no account", arrival=20)],
        },
    ]
    schemas = dict(zip(LOGS, (ATOM, TRIPLE, DEPOSIT, REDEEM, PRICE)))
    for i, rows in enumerate(batches):
        batch = {log: spark.createDataFrame(rows.get(log, []), schemas[log]) for log in LOGS}
        ledger.apply(batch, i)
        logs = {log: logs[log].unionByName(batch[log]) for log in LOGS}
    ledger.apply(batch, 1)  # a batch that is tried again counts once
    assert_equals_rebuild(ledger, LedgerModel(LedgerLogs.from_raw(*[logs[log] for log in LOGS])))


def test_a_new_log_shuffles_only_events_delivered_again(spark, monkeypatch):
    rows = [deposit(f"d{i}", 1000 + i, i) for i in range(50)] + [deposit("d7", 1007, 99, arrival=9)]
    rows = spark.createDataFrame(rows, DEPOSIT)
    unclear = rows.limit(1).selectExpr(*[f"CAST(null AS {t}) AS {c}" if c in ("transaction_hash", "created_at") else c for c, t in rows.dtypes])
    rows = rows.unionByName(unclear)
    monkeypatch.setattr(ingest_jobs, "FEW_EVENTS", 0)
    merged = []
    monkeypatch.setattr(ingest_jobs, "merge_deliveries", lambda stored, batch: merged.append(batch) or merge_deliveries(stored, batch))
    store = upsert_log(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "deposits", rows)
    assert merged[-1].count() == 3
    assert sorted(map(str, store.read("deposits").collect())) == sorted(map(str, merge_deliveries(None, rows).collect()))


def test_a_small_batch_reads_and_writes_its_buckets_only(spark):
    many = [deposit(f"d{i}", 1000 + i, i, term=f"0x{i % 50:02x}") for i in range(400)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = upsert_log(spark, root, "deposits", spark.createDataFrame(many, DEPOSIT))
    second = upsert_log(spark, root, "deposits", spark.createDataFrame([deposit("new", 2000, 1), deposit("new", 2000, 2, arrival=5)], DEPOSIT))
    changed = [b for b, place in second.tables["deposits"]["places"].items() if place != first.tables["deposits"]["places"].get(b)]
    assert len(changed) == 1 and second.read("deposits").count() == 401
    assert second.read("deposits").where("transaction_hash = 'new'").select("total_shares", "deliveries").first() == ("2", 2)


def test_small_batches_write_what_they_change(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert_log(spark, root, "deposits", spark.createDataFrame([deposit(f"d{i}", 1000 + i, i) for i in range(400)], DEPOSIT))
    for i in range(4):  # each replaces one event and adds one
        store = upsert_log(spark, root, "deposits", spark.createDataFrame([deposit("d7", 1007, 900 + i, arrival=10 + i), deposit(f"new{i}", 2000, 1)], DEPOSIT))
    assert store.read("deposits").count() == 404
    assert [r.total_shares for r in store.read("deposits").where("transaction_hash = 'd7'").collect()] == ["903"]
    written = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").schema("assets string").parquet(f"{root}/deposits").where("assets is not null")
    assert written.count() == 408


def test_small_files_share_a_batch_when_read_by_size(spark, small_dir):
    d, read = make_split_dir(small_dir), []
    query = read_stream(spark, d, "stream_entries", BY_SIZE).writeStream.foreachBatch(lambda rows, _: read.append(rows.count()))
    query.option("checkpointLocation", f"{d}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert read == [spark.read.parquet(f"{d}/stream_entries-*.parquet").count()]


@pytest.mark.parametrize("folder", [True, False])
def test_tables_stream_as_files_and_as_folders(spark, small_dir, folder):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    entries = spark.read.parquet(os.path.join(small_dir, "stream_entries.parquet"))
    if folder:
        entries.repartition(2).write.parquet(f"{d}/stream_entries.parquet")
    else:
        shutil.copy(os.path.join(small_dir, "stream_entries.parquet"), d)
    read = []
    query = read_stream(spark, d, "stream_entries").writeStream.foreachBatch(lambda rows, _: read.append(rows.count()))
    query.option("checkpointLocation", f"{d}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sum(read) == entries.count() and len(read) == (2 if folder else 1)


def test_a_table_keeps_its_version_when_publishing_the_next_one_fails(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert storage.read_table(spark, root, "t") is None
    storage.write_table(spark, spark.range(2), root, "t")
    storage.write_version(spark.range(5), root, "t")  # written, never published
    assert storage.read_table(spark, root, "t").count() == 2
    storage.write_table(spark, spark.range(3), root, "t")
    assert storage.read_table(spark, root, "t").count() == 3

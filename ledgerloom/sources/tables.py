"""Reading the ledger's input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TYPED_LOGS = (
    "atom_created_events",
    "triple_created_events",
    "deposited_events",
    "redeemed_events",
    "share_price_changed_events",
)
LOG_TABLES = TYPED_LOGS + ("generic_events",)

# event name carried by each typed log
LOG_EVENT_NAMES = {
    "atom_created_events": "AtomCreated",
    "triple_created_events": "TripleCreated",
    "deposited_events": "Deposited",
    "redeemed_events": "Redeemed",
    "share_price_changed_events": "SharePriceChanged",
}


# How much of a stream's files a micro-batch takes. Each batch has fixed costs, so that a
# stream of many small files is read by size; a larger file is a batch of its own.
ONE_FILE = {"maxFilesPerTrigger": 1}
BY_SIZE = {"maxBytesPerTrigger": 64 << 20}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).deposited_events`` reads that table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_stream(spark: SparkSession, data_dir: str, name: str, limit: dict[str, int] = ONE_FILE) -> DataFrame:
    """A table's files as a stream, from the start, as many per micro-batch as ``limit`` says.

    The table may be one file, several whose names start with its name, or a folder of
    files. The pattern finds all of these, and files that are added later.
    """
    path = f"{data_dir.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).options(**limit).parquet(path)

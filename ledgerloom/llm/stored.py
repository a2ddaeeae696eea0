"""Intermediate tables kept in the cluster's shared folder, so that later steps read them instead of recomputing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import work_dir
from ledgerloom.sources.tables import read_table


#: Stands for a null id where joins and groups would drop or mix nulls.
NO_ID = -(2**63)


def whole_id() -> Column:
    """``doc_id`` for use in pandas, which would turn a column with a null into inexact floats."""
    return F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")


def with_null_ids(df: DataFrame) -> DataFrame:
    """Rows that came from pandas, their missing ids null again."""
    return df.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to a new shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")

"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. ``run`` writes every stage's
result to the shared folder and reads it back, so that a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import languages, near_duplicates, packing, private_data, repeated_lines
from ledgerloom.llm.stored import documents, stored


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars made to fit the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit no language of the corpus."""
    found = languages.predicted(F.col("text"), languages.learned(docs))
    return docs.select(F.struct("*").alias("row"), found.alias("found")).where("found.accepted").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one occurrence of every line that repeats across the corpus."""
    return with_length(repeated_lines.deduplicated(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return near_duplicates.one_per_class(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data."""
    return with_length(private_data.replaced(docs, "surrogates"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns every text to training sequences."""
    return packing.packed(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table: where each remaining text goes."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

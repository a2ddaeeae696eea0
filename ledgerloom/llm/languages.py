"""Language identification with one Kneser-Ney letter model per language.

A text belongs to the language whose model finds it least surprising per letter.
How surprising a language's own text is, and how much that varies, is known from
its corpus counts; a text far beyond it is rejected as none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.letters import KneserNey, coded, groups_by_size, trigram_counts, trigrams
from ledgerloom.llm.stored import documents

UNKNOWN = "und"
#: Letters depend on each other, so that the evidence of a text is this share of their summed log probabilities.
INDEPENDENT = 0.25
#: A text is rejected beyond this many nats per letter over the language's mean, plus so many standard errors.
SLACK = 1.0
ERRORS = 6.0


def learned(docs: DataFrame) -> dict[str, KneserNey]:
    """A model per value of ``lang``, from all rows that have text and language.

    Only trigram counts reach the driver: at most 2**18 rows a language.
    """
    counts = trigram_counts(docs.select(F.col("lang").alias("label"), "text")).toPandas()
    return {lang: KneserNey(c["trigram"].to_numpy(), c["n"].to_numpy()) for lang, c in counts.groupby("label")}


def predicted(text: Column, models: dict[str, KneserNey]) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``accepted`` for a text.

    A null text or one without a letter is ``und`` with score 0 and not accepted.
    """
    names = sorted(models)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = [models[n].table() for n in names]
        usual = np.array([models[n].surprise for n in names])
        spread = np.sqrt([models[n].spread for n in names])
        for batch in batches:
            parts = [pd.DataFrame({"lang_pred": [], "score": [], "accepted": []})]
            for texts in groups_by_size(batch.fillna("")):
                codes, starts = coded(texts)
                at = trigrams(codes)
                letters = np.add.reduceat(codes > 0, starts, dtype=np.int64)
                sizes = np.diff(np.append(starts, len(codes)))
                if not names:
                    parts.append(pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts))))
                    continue
                logs = np.stack([np.add.reduceat(t[at], starts) for t in tables], 1)
                best = logs.argmax(1)
                evidence = np.exp(INDEPENDENT * (logs - logs.max(1, keepdims=True)))
                surprise = -logs.max(1) / sizes
                usable = letters > 0
                parts.append(
                    pd.DataFrame(
                        {
                            "lang_pred": np.where(usable, np.array(names, object)[best], UNKNOWN),
                            "score": np.where(usable, 1 / evidence.sum(1), 0.0),
                            "accepted": usable & (surprise <= usual[best] + SLACK + ERRORS * spread[best] / np.sqrt(sizes)),
                        }
                    )
                )
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    udf = F.pandas_udf(run, "lang_pred string, score double, accepted boolean")
    return udf.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def held_out() -> Column:
    """A fixed quarter of the documents, by a hash of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identified(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Columns: doc_id, held_out, lang_pred, score (the chance of ``lang_pred`` among
    the learned languages), accepted (false where the text fits none of them).
    """
    models = learned(docs.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), predicted(F.col("text"), models).alias("found"))
    return rows.select("doc_id", "held_out", "found.*")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identified(documents(spark, data_dir))

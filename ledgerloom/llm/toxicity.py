"""Toxicity scores on text restored from disguise.

Insults are often written so that word lists miss them: with digits and signs for
letters, with letters repeated, or spaced out. Each disguised word is a lattice of
the letters that it may stand for, and the best path under a character language
model of the corpus restores it. A logistic model scores the restored words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.letters import BITS, CODES, KneserNey, code_table, trigram_counts
from ledgerloom.llm.stored import documents, stored
from ledgerloom.sources.tables import read_table

#: Letters that a sign can stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = ".-_*'~^,;:/\\"
MASKED = "aeiou"  # what a star may hide

#: Nats for reading a sign as a letter, for dropping a repeated letter or a separator, and for filling in a masked one.
SUBSTITUTED, DROPPED, FILLED = 0.5, 2.5, 1.5
#: Longer runs are codes, numbers or noise, not disguised words.
LONGEST_WORD = 30

SPACED = re.compile(r"(?<!\S)[^\W_](?: [^\W_]){3,}(?!\S)")
EDGE = "\"'`.,;:?!()[]{}<>*#%&|=~^-_/\\"

#: Labelled documents that the classifier is fitted on, chosen by a hash of their id.
LABELLED = 20_000
#: Words and word beginnings that the classifier may use.
FEATURES = 2_000
#: Letters of a word that stand for its family, so that inflected forms count together.
STEM = 5


class Restorer:
    """Restores disguised words by Viterbi decoding; remembers the words that it has seen."""

    def __init__(self, model: KneserNey):
        self.log = model.table()
        self.code = code_table()
        self.known: dict[str, str] = {}

    def decode(self, word: str) -> str:
        """The likeliest letters behind a word."""
        start = (0, 0)
        best = {start: (0.0, "")}  # by the last two letter codes
        for i, sign in enumerate(word):
            paths: dict[tuple[int, int], tuple[float, str]] = {}

            def offer(state: tuple[int, int], score: float, text: str) -> None:
                if state not in paths or paths[state][0] < score:
                    paths[state] = (score, text)

            letters = [(sign, 0.0)] if sign.isalpha() else [(x, -SUBSTITUTED) for x in STANDS_FOR.get(sign, "")]
            if sign == "*":
                letters = [(x, -FILLED) for x in MASKED]
            droppable = sign in SEPARATORS or (i > 0 and word[i - 1] == sign)
            for (a, b), (score, text) in best.items():
                for letter, cost in letters:
                    c = int(self.code[ord(letter)])
                    offer((b, c), score + cost + self.log[a << 2 * BITS | b << BITS | c], text + letter)
                if droppable or not letters:
                    offer((a, b), score - DROPPED, text)
            best = paths
        ends = ((score + self.log[a << 2 * BITS | b << BITS], text) for (a, b), (score, text) in best.items())
        return max(ends)[1]

    def word(self, written: str) -> str:
        """The word behind one lower-case run without spaces; "" where there is none."""
        found = self.known.get(written)
        if found is None:
            core = written.strip(EDGE)
            letters = sum(map(str.isalpha, core))
            disguised = letters < len(core) or re.search(r"(.)\1\1", core)
            found = core
            if disguised:
                found = self.decode(core) if 2 <= letters and len(core) <= LONGEST_WORD and letters * 3 >= len(core) else ""
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[written] = found
        return found

    def words(self, text: str) -> set[str]:
        """The distinct words of a text after restoring; spaced-out letters count as one word."""
        low = text.lower()
        found = set(map(self.word, set(low.split())))
        for run in SPACED.finditer(low):
            joined = run[0].replace(" ", "")
            if len(joined) <= LONGEST_WORD and len(set(joined)) > 1:
                found.add(self.word(joined))
        found.discard("")
        return found


def features(words: Iterable[str]) -> set[str]:
    """A text's words and, marked by a star, the beginnings of the longer ones."""
    words = set(words)
    return words | {w[:STEM] + "*" for w in words if len(w) >= STEM}


def fitted(rows: list[list[int]], labels: np.ndarray, n_features: int, steps: int = 600, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps; each row lists the features that it has."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.array([f for r in rows for f in r], np.int64)
    weights, bias = np.zeros(n_features), 0.0
    moment, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(row, weights[feature], len(rows)) + bias
        error = 1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels
        slope = np.append(np.bincount(feature, error[row], n_features) / len(rows) + penalty * weights, error.mean())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def held_out() -> Column:
    """A fixed fifth of the documents, by a hash of their id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learned(docs: DataFrame, labels: DataFrame, model: KneserNey) -> tuple[dict[str, float], float]:
    """Weights of telling features and the bias, from up to ``LABELLED`` labelled documents.

    Their restored words are stored once; features are chosen by how differently
    often they occur in toxic and other documents.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "features": [sorted(features(restorer.words(t))) for t in frame["text"]]})

    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = stored(rows.select("toxic", "text").mapInPandas(run, "toxic int, features array<string>"), "toxicity-features")
    n_toxic, n = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    share = n_toxic / max(n, 1)
    if not n_toxic or n_toxic == n:
        return {}, float(np.log((n_toxic + 0.5) / (n - n_toxic + 0.5)))
    each = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = each.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where("n >= 5")
    telling = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * F.lit(share * (1 - share)))
    names = [r[0] for r in counts.orderBy(telling.desc(), "feature").limit(FEATURES).select("feature").collect()]
    number = {f: i for i, f in enumerate(names)}
    known = rows.select("toxic", F.array_intersect("features", F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")).alias("f")).toPandas()
    weights, bias = fitted([[number[f] for f in r] for r in known["f"]], known["toxic"].to_numpy(float), len(names))
    return {f: float(weights[i]) for f, i in number.items() if abs(weights[i]) > 1e-3}, bias


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The chance that each document is toxic: doc_id, held_out, score, predicted.

    The letter model counts all texts. Empty and null texts have no words and get
    the chance of a text without telling ones.
    """
    counts = trigram_counts(docs.select(F.lit("all").alias("label"), "text")).toPandas()
    if not len(counts):
        counts = pd.DataFrame({"trigram": [0], "n": [1]})
    model = KneserNey(counts["trigram"].to_numpy(), counts["n"].to_numpy())
    weights, bias = learned(docs, labels, model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(model)
        for batch in batches:
            odds = np.array([bias + sum(weights[f] for f in features(restorer.words(t)) & weights.keys()) for t in batch.fillna("")], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    score = F.pandas_udf(run, "double")("text")
    rows = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return rows.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels table."""
    return scored(documents(spark, data_dir), read_table(spark, data_dir, "labels"))

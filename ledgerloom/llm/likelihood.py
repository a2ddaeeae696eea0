"""How likely a text is, by summing over all its spellings from subword pieces.

A word that the training texts hold may be written whole, at its frequency there, or
from pieces of an existing vocabulary. One forward pass over the word's lattice adds
up all these ways. Training only weighs the pieces anew; the vocabulary stays.

A text is in one of the training texts' languages, and which one is summed over too:
the most frequent words have a frequency in each language. The language of a scored
text is never read.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import LOWER, UPPER, parts, raw
from ledgerloom.llm.lattice import Lattice, vocabulary
from ledgerloom.llm.stored import documents, stored

#: Languages with word frequencies of their own, largest first. All others share one more set.
LANGUAGES = 15
#: Numbers in the table of frequent words that every task gets: words times languages.
TABLE = 1 << 20
#: Times that the pieces are weighed anew by their use in the training words.
ROUNDS = 2
#: So many words of evidence does a language need before its own frequencies outweigh the common ones.
TRUST = 1000
#: Different words that a worker counts before it passes them on.
WORDS_AT_ONCE = 400_000
TO_LOWER = bytes.maketrans(UPPER, LOWER)
LN10 = np.log(10)


def words_of(text: bytes) -> list[bytes]:
    """Runs without ASCII white space, A-Z in lower case."""
    return text.translate(TO_LOWER).split()


def language_numbers(docs: DataFrame) -> list[str | None]:
    """The training texts' most frequent languages."""
    return [r["lang"] for r in docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()]


def group_of(languages: list[str | None]) -> Column:
    """The place of a row's language among the given ones, or the place after them."""
    number = F.lit(len(languages))
    for i, lang in enumerate(languages):
        number = F.when(F.col("lang").eqNullSafe(F.lit(lang)), i).otherwise(number)
    return number


def word_counts(docs: DataFrame, learn: Column, languages: list[str | None]) -> DataFrame:
    """Every different word of all texts: word, counts (in the training texts of each language), total."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter[bytes]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for group, words in counts.items():
                columns = [pa.array(words.keys(), pa.binary()), pa.array([group] * len(words), pa.int32()), pa.array(words.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "group", "n"])
            counts.clear()

        for part in parts(batches):
            for text, group in zip(raw(part.column(0)), part.column(1).to_pylist()):
                counts.setdefault(group, Counter()).update(words_of(text))
            if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                yield from counted()
        yield from counted()

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.when(learn, group_of(languages)).otherwise(-1).alias("group"))
    found = rows.mapInArrow(run, "word binary, group int, n long")
    sums = [F.sum(F.when(F.col("group") == i, F.col("n")).otherwise(0)) for i in range(len(languages) + 1)]
    counts = found.groupBy("word").agg(F.array(*sums).alias("counts"))
    return counts.withColumn("total", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))


def pieces_weighed(words: DataFrame, pieces: list[bytes], logs: np.ndarray) -> np.ndarray:
    """Log weights of the pieces by their use in the training words, each different word counted once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(pieces, logs), np.zeros(len(pieces))
        for batch in batches:
            total += lattice.uses(batch.column(0).to_pylist())
        (used,) = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["piece", "uses"])

    uses = np.full(len(pieces), 0.01)  # a piece without use stays possible
    found = words.where("total > 0").select("word").mapInArrow(run, "piece int, uses double")
    rows = found.groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
    uses[rows["piece"].to_numpy(np.int64)] += rows["uses"].to_numpy(float)
    return np.log(uses / uses.sum())


@dataclass
class Corpus:
    """Sums over the training texts."""

    texts: int
    words: int  # with repeats
    kinds: int  # different words
    discount: float  # taken from each word's count, for words not seen yet

    @classmethod
    def of(cls, words: DataFrame, texts: int) -> Corpus:
        n, kinds, once, twice = words.agg(F.coalesce(F.sum("total"), F.lit(0)), *[F.count_if(F.expr(c)) for c in ("total > 0", "total = 1", "total = 2")]).first()
        return cls(texts, n, kinds, min(max(once / max(once + 2 * twice, 1), 0.1), 0.9))

    @property
    def tokens(self) -> int:
        return self.words + self.texts  # every text has an end

    @property
    def end(self) -> float:
        """The chance that a text ends rather than goes on."""
        return (self.texts + 1) / (self.tokens + 2)

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """log10 of add-one frequencies, with one more kind for all unknown tokens."""
        return np.log10((counts + 1) / (self.tokens + self.kinds + (self.texts > 0) + 1))

    def common(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 of a word's chance: written whole, or spelled in any way."""
        if not self.words:
            return spelled / LN10
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(counts - self.discount, 0) / self.words)
        return np.logaddexp(whole, np.log(self.discount * self.kinds / self.words) + spelled) / LN10


def word_scores(words: DataFrame, corpus: Corpus, pieces: list[bytes], logs: np.ndarray) -> DataFrame:
    """Each word with ``base`` (add-one) and ``score`` (over all its spellings), both log10."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, logs)
        for batch in batches:
            total = batch.column(1).to_numpy()
            spelled = lattice.likelihoods(batch.column(0).to_pylist())
            columns = [*batch.columns, pa.array(corpus.add_one(total)), pa.array(corpus.common(total, spelled))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "total", "counts", "base", "score"])

    return words.select("word", "total", "counts").mapInArrow(run, "word binary, total long, counts array<long>, base double, score double")


class Frequent:
    """The most frequent words with their scores in each language."""

    def __init__(self, rows: pa.Table, sizes: np.ndarray, texts: np.ndarray):
        self.words = rows["word"].to_pylist()
        self.total, self.base = rows["total"].to_numpy(), rows["base"].to_numpy()
        counts = np.array(rows["counts"].to_pylist(), float).reshape(len(self.words), len(sizes))
        chance = 10 ** rows["score"].to_numpy()
        share, here = chance.sum(), counts.sum(0)
        # a language first decides between frequent and rare words, then among the frequent ones
        frequent = (here + TRUST * share) / (sizes + TRUST)
        self.scores = np.log10(frequent * (counts + TRUST * chance[:, None] / max(share, 1e-300)) / (here + TRUST))
        self.rare = np.log10((1 - frequent) / (1 - share))
        self.prior = np.log10((texts + 1) / (texts + 1).sum())


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words from some frequency on, at most ``most`` of them."""
    step = F.floor(F.log2("total") * 16)
    steps = words.where("total > 0").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    sizes = np.cumsum([r["count"] for r in steps])
    fitting = int(np.searchsorted(sizes, most, "right"))
    least = steps[fitting - 1]["step"] if fitting else 1 << 30
    return words.where((F.col("total") > 0) & (step >= least))


def scored(docs: DataFrame, learn: Column, model_file: str) -> DataFrame:
    """The likelihood of every text, learned from the rows where ``learn`` holds.

    Columns: doc_id, learned, n_tokens (words and one end), n_known (those that the
    training texts hold), train_tokens, base_score (add-one frequencies), score; both
    scores are log10. A null text counts as empty, rows that repeat others have equal
    results and count in training as often as they occur, and an empty table gives no
    rows. Without training texts, pieces alone give the score.

    Frequent words are scored where the text is read. Only the others, none of them
    frequent enough to burden one task, are joined with the table of all words.
    """
    pieces, logs = vocabulary(model_file)
    train = docs.where(learn)
    languages = language_numbers(train)
    words = stored(word_counts(docs, learn, languages), "word-counts")
    texts = np.zeros(len(languages) + 1)
    for group, n in train.select(group_of(languages).alias("group")).groupBy("group").count().collect():
        texts[group] = n
    corpus = Corpus.of(words, int(texts.sum()))
    for _ in range(ROUNDS if corpus.words else 0):
        logs = pieces_weighed(words, pieces, logs)
    table = stored(word_scores(words, corpus, pieces, logs), "word-scores")
    sums = table.agg(*[F.coalesce(F.sum(F.get("counts", F.lit(i))), F.lit(0)) for i in range(len(texts))]).first()
    known = Frequent(most_frequent(table, TABLE // len(texts)).toArrow(), np.array(sums, float), texts)
    end_base, end, more = float(corpus.add_one(np.array(corpus.texts))), np.log10(corpus.end), np.log10(1 - corpus.end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(known.words)}
        for part in parts(batches):
            rows = []
            for text in raw(part.column(0)):
                found = words_of(text)
                at = [number.get(w, -1) for w in found]
                rare = [w for w, i in zip(found, at) if i < 0]
                places = np.array(at, np.int64)
                places = places[places >= 0]
                ways = known.prior + known.scores[places].sum(0) + len(rare) * known.rare
                score = np.logaddexp.reduce(ways * LN10) / LN10 + len(found) * more + end
                rows.append((len(found) + 1, len(places) + (corpus.texts > 0), known.base[places].sum() + end_base, score, rare))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())))]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *columns], names=["doc_id", "learned", "n_tokens", "n_known", "base", "score", "rare"])

    whole = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id", learn.alias("learned"))
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, base double, score double, rare array<binary>"
    rows = stored(whole.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    others = rows.select("row", F.explode("rare").alias("word")).join(table.select("word", "total", "base", "score"), "word")
    others = others.groupBy("row").agg(F.count_if(F.col("total") > 0).alias("known_too"), F.sum("base").alias("base_too"), F.sum("score").alias("score_too"))

    def both(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    return rows.drop("rare").join(others, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        both("n_known", "known_too").alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        both("base", "base_too").alias("base_score"),
        both("score", "score_too").alias("score"),
    )


def likelihoods_of_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The likelihood of every document, learned from six sevenths of them.

    Which documents are held out is fixed by a hash of their id. The pieces are those
    of ``model_file``, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = scored(documents(spark, data_dir), ~held_out, path)
    return rows.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

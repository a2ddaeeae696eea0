"""Ranked search for many queries at once, with the work that they share done once.

Queries have terms in common. Sets of terms that several queries hold are mined
first, pair by pair, and form a graph: each node's scores are the sum of two others'.
For every batch of documents each node is worked out once, and a query's scores are
the sum of the few nodes that cover its terms.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import LOWER, UPPER, parts, raw
from ledgerloom.llm.stored import NO_ID, documents, stored
from ledgerloom.sources.tables import read_table

#: Best documents returned for each query.
BEST = 10
#: Queries that are answered in one pass over the documents.
QUERIES_AT_ONCE = 512
#: Documents whose scores are worked out together.
DOCUMENTS_AT_ONCE = 1024
OTHERS = bytes(b for b in range(128) if not chr(b).isalnum())
TERM_BYTES = bytes.maketrans(UPPER + OTHERS, LOWER + b" " * len(OTHERS))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are put in lower case."""
    return text.translate(TERM_BYTES).split()


def sharing_graph(queries: list[set[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Nodes that several queries share, and the nodes that make up each query.

    Numbers below ``terms`` are terms. Node ``terms + i`` joins the i-th pair. The pair
    that most queries hold is joined first, until no two queries share a pair.
    """
    holders: dict[int, int] = {}  # a node's queries, as bits
    for q, members in enumerate(queries):
        for t in members:
            holders[t] = holders.get(t, 0) | 1 << q
    shared = [n for n, bits in sorted(holders.items()) if bits.bit_count() > 1]
    heap = [(-both, a, b) for i, b in enumerate(shared) for a in shared[:i] if (both := (holders[a] & holders[b]).bit_count()) > 1]
    heapq.heapify(heap)
    pairs: list[tuple[int, int]] = []
    while heap:
        count, a, b = heapq.heappop(heap)
        common = holders[a] & holders[b]
        if common.bit_count() != -count:  # changed by an earlier join
            if common.bit_count() > 1:
                heapq.heappush(heap, (-common.bit_count(), a, b))
            continue
        node = terms + len(pairs)
        pairs.append((a, b))
        holders[a] &= ~common
        holders[b] &= ~common
        for other, bits in holders.items():
            if (both := (bits & common).bit_count()) > 1:
                heapq.heappush(heap, (-both, other, node))
        holders[node] = common
    parts_of: list[list[int]] = [[] for _ in queries]
    for node, bits in holders.items():
        while bits:
            parts_of[(bits & -bits).bit_length() - 1].append(node)
            bits &= bits - 1
    return pairs, parts_of


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """One narrow row per document: doc_id, n (its terms), terms (numbers of those that queries hold), times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            rows = []
            for text in raw(part.column(0)):
                found = terms_of(text)
                hits = Counter(filter(None.__ne__, map(number.get, found)))
                rows.append((len(found), list(hits), list(hits.values())))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays([part.column(1), *columns], names=["doc_id", "n", "terms", "times"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


class BestOfTask:
    """The best documents of each query among those that a task has seen."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        old_scores, old_ids = self.kept[query]
        least = old_scores[-1] if len(old_scores) == self.best else 1
        (good,) = np.nonzero(scores >= max(least, 1))
        if len(good):
            scores, ids = np.concatenate([old_scores, scores[good]]), np.concatenate([old_ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.best]
            self.kept[query] = scores[order], ids[order]


def best_for(queries: list[tuple[int | None, bytes]], docs: DataFrame, best: int) -> DataFrame:
    """The best documents for a bounded number of queries (id, text): item, doc_id, score."""
    found = [terms_of(text) for _, text in queries]
    number = {t: i for i, t in enumerate(dict.fromkeys(t for terms in found for t in terms))}
    pairs, parts_of = sharing_graph([{number[t] for t in terms} for terms in found], len(number))
    rows = stored(term_counts(docs, number), "query-terms")
    total, length = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(number))
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)
    names = [i for i, _ in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = BestOfTask(len(names), best)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                ids, fill = part.column(0).to_numpy(), part.column(1).to_numpy()
                sizes = part.column(2).value_lengths().to_numpy()
                doc, term, times = np.repeat(np.arange(len(part)), sizes), part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                scores = np.zeros((len(number) + len(pairs), len(part)), np.int64)
                scores[term, doc] = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * fill[doc]))
                for i, (a, b) in enumerate(pairs, len(number)):
                    np.add(scores[a], scores[b], out=scores[i])
                for query, nodes in enumerate(parts_of):
                    if nodes:
                        top.add(query, scores[nodes].sum(0), ids)
        for query, (scores, ids) in enumerate(top.kept):
            yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    # how much a document's length weighs against its matches; in decimals, as the product outgrows 64 bits on large corpora
    fill = F.lit(10).cast("long") if not length else F.expr(f"10 + (cast(90 * n as decimal(20, 0)) * {total}BD) div {length}BD")
    hits = rows.where(F.size("terms") > 0).select("doc_id", fill.cast("long").alias("fill"), "terms", "times")
    by_task = hits.mapInArrow(run, "query int, doc_id long, score long")
    item_ids = F.array(*[F.lit(i).cast("long") for i in names])
    return by_task.select("query", F.get(item_ids, F.col("query")).alias("item_id"), "doc_id", "score")


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The best documents for the text of every item: item_id, rank, doc_id, score.

    The score adds up, over the item's different terms, how rare a term is times a
    measure of how often the document holds it for its length. Documents without any
    of the terms are not ranked. Equal scores follow the doc_id, null ids first.

    Null texts have no terms. Items that repeat id and text count once; items that
    only share their id are ranked apart. Repeated documents are ranked as often as
    they occur. Items are read in blocks, each answered by one pass over all documents.
    """
    texts = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().orderBy("item_id", "text")
    blocks: Iterable[tuple] = batched(((r["item_id"], r["text"].encode()) for r in texts.toLocalIterator()), QUERIES_AT_ONCE)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    answers = [best_for(list(block), docs, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best) for block in blocks]
    if not answers:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, answers).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, the documents that are most like it: where a test set may have leaked into the corpus."""
    return ranked(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


# The same ranking in DuckDB's SQL, over the tables registered as views by their names. Tests compare the two.
BENCHMARK_SEARCH_SQL = r"""
WITH found AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), lengths AS (SELECT doc_id, count(*) AS n FROM found GROUP BY doc_id
), corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths
), times AS (SELECT doc_id, term, count(*) AS tf FROM found WHERE term IN (SELECT term FROM asked) GROUP BY doc_id, term
), weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM times, corpus GROUP BY term
), scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN times USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

"""Packing documents into training sequences by conflict-constrained best fit.

Open sequences, the bins, are ordered by the room left in them. Each carries one
bitmap of the sources and one of the duplicate clusters that it holds. A piece
goes to the tightest bin with room for it that holds neither its source nor its
cluster; the search walks up from the first bin that is large enough.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.stored import documents, whole_id, with_null_ids

#: Room of a bin in characters, about 2,000 tokens.
CAPACITY = 8192
#: Pieces that are packed together. A mix of so many fills bins well, and more would only cost memory.
TOGETHER = 4096


def best_fit(sizes: list[int], sources: list[str | None], clusters: list[int | None], capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """The bin and the start within it for every piece; large pieces are placed first."""
    bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    # a cluster with one piece here can't conflict and needs no bit
    repeated = [c for c, n in Counter(c for c in clusters if c is not None).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    order: list[tuple[int, int]] = []  # (room left, bin)
    holds_sources: list[int] = []
    holds_clusters: list[int] = []
    placed = [(0, 0)] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[piece], bit.get(sources[piece], 0), cluster_bit.get(clusters[piece], 0)
        at = bisect_left(order, (size, -1))
        while at < len(order) and (holds_sources[order[at][1]] & source or holds_clusters[order[at][1]] & cluster):
            at += 1
        if at < len(order):
            room, chosen = order.pop(at)
        else:
            room, chosen = capacity, len(holds_sources)
            holds_sources.append(0)
            holds_clusters.append(0)
        placed[piece] = (chosen, capacity - room)
        holds_sources[chosen] |= source
        holds_clusters[chosen] |= cluster
        if room > size:
            insort(order, (room - size, chosen))
    return placed


def same_text() -> Column:
    """The default duplicate cluster: texts that agree but for case and white space."""
    return F.xxhash64(F.lower(F.regexp_replace("text", r"\s+", " ")))


def packed(docs: DataFrame, capacity: int = CAPACITY, cluster: Column | None = None) -> DataFrame:
    """Where every document's text goes: doc_id, piece, start, size, bin_id, offset.

    ``start`` and ``size`` cut the piece from the text, ``offset`` is its place in
    the bin; all count characters. A text beyond ``capacity`` fills whole bins and
    its rest is packed like any other piece. A null or empty text has one row with
    size 0 and no bin. A null source never conflicts. Pieces are mixed by a hash,
    so that one large source or cluster spreads over all tasks.
    """
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    rows = docs.select(whole_id(), F.col("source").cast("string").alias("source"), (same_text() if cluster is None else cluster).alias("cluster"), length.alias("n"))
    last = F.greatest(F.ceil(F.col("n") / capacity) - 1, F.lit(0))
    pieces = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    pieces = pieces.select("doc_id", "source", "cluster", "piece", (F.col("piece") * capacity).alias("start"), F.least(F.lit(capacity), F.col("n") - F.col("piece") * capacity).alias("size"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_bin = TaskContext.get().partitionId() << 40
        for group in regrouped(frames, TOGETHER):
            full = group["size"] > 0
            used, rest = group[full], group[~full]
            places = best_fit(used["size"].tolist(), [s if isinstance(s, str) else None for s in used["source"]], used["cluster"].tolist(), capacity)
            out = used[["doc_id", "piece", "start", "size"]].assign(
                bin_id=pd.array([next_bin + b for b, _ in places], "Int64"), offset=pd.array([o for _, o in places], "Int64")
            )
            next_bin += 1 + max((b for b, _ in places), default=0)
            yield out
            yield rest[["doc_id", "piece", "start", "size"]].assign(bin_id=pd.array([None] * len(rest), "Int64"), offset=pd.array([None] * len(rest), "Int64"))

    mixed = pieces.withColumn("mix", F.xxhash64("doc_id", "piece", "cluster"))
    ordered = mixed.repartition("mix").sortWithinPartitions("mix", "doc_id", "piece", "source")
    return with_null_ids(ordered.mapInPandas(run, "doc_id long, piece long, start long, size long, bin_id long, offset long"))


def regrouped(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of ``most`` rows, whatever the size of the incoming ones."""
    waiting: list[pd.DataFrame] = []
    n = 0
    for frame in frames:
        while n + len(frame) >= most:
            yield pd.concat([*waiting, frame.iloc[: most - n]], ignore_index=True)
            frame, waiting, n = frame.iloc[most - n :], [], 0
        waiting.append(frame)
        n += len(frame)
    if n:
        yield pd.concat(waiting, ignore_index=True)


def packing_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of all documents into sequences."""
    return packed(documents(spark, data_dir))

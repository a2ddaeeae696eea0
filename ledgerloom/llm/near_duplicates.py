"""Near-duplicate documents by DartMinHash signatures.

Every unit of a shingle's weight is a region into which hashed darts fall, at
random times and for random signature coordinates. A document sees the darts in
its own regions and keeps the earliest for each coordinate. Two documents then
agree in a coordinate as often as their weighted similarity says, and only a few
hundred darts a document are ever looked at. Coordinates are banded; documents
that share a band are compared exactly with one of them, another in each band. Where
this leaves a band with several classes, its documents are also compared with all
others that share one of their rarest shingles, which every similar pair does.

A short sketch of each document's shingles tells how many at least are in only one
of two documents. It rules out most pairs before their texts are fetched, and never
a similar one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.letters import groups_by_size
from ledgerloom.llm.shingles import BASE, counted, mixed, similarities
from ledgerloom.llm.stored import NO_ID, documents, stored, whole_id, with_null_ids

SIMILARITY = 0.8
#: Signature coordinates (a power of two) and how many make a band: at similarity 0.8, one pair in 5,000 shares no band.
COORDINATES = 64
ROWS = 4
#: Characters of text and pairs of texts whose shingles a worker holds at once.
CHARS_AT_ONCE = 2_000_000
PAIRS_AT_ONCE = 200
#: Counters that tell rare shingles from common ones; shingles share them by hash.
COUNTERS = 1 << 20
#: Bits in a sketch, a power of two: each says whether an odd number of shingles falls on it.
SKETCH_BITS = 512
#: Keeps rounding from dropping a pair of just the least similarity.
ROUNDING = 1e-6


def signatures(elements: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """A row of COORDINATES dart hashes for each of n texts, given by their shingles; texts without words get zeros."""
    result = np.zeros((n, COORDINATES), np.uint64)
    weight = np.bincount(text, minlength=n)
    # so many darts leave a coordinate empty once in some hundred; such texts wait twice as long
    wait = (math.log(COORDINATES) + 2) * COORDINATES / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        here = open_texts[text]
        dart, owner, time = elements[here], text[here], np.zeros(int(here.sum()))
        seen = []
        while len(dart):
            dart = mixed(dart + BASE)
            time = time - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2**53)
            landed = time <= wait[owner]
            dart, owner, time = dart[landed], owner[landed], time[landed]
            seen.append((dart, owner, time))
        darts, owners, times = (np.concatenate(x) for x in zip(*seen))
        named = mixed(darts)
        slot = owners * COORDINATES + (named & np.uint64(COORDINATES - 1)).astype(np.int64)
        order = np.lexsort((times, slot))
        slots, first = np.unique(slot[order], return_index=True)
        result.reshape(-1)[slots] = named[order][first]
        filled = np.bincount(slots // COORDINATES, minlength=n)
        open_texts &= filled < COORDINATES
        wait = wait * 2
    return result


def bands(signed: np.ndarray) -> np.ndarray:
    """The band hashes of each row of dart hashes."""
    total = np.zeros((len(signed), COORDINATES // ROWS), np.uint64) + np.arange(COORDINATES // ROWS, dtype=np.uint64)
    for k in range(ROWS):
        total = mixed(total * BASE + signed[:, k::ROWS])
    return total.view(np.int64)


def sketches(elements: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """A row of SKETCH_BITS bits, in numbers of 64, for each of n texts.

    Shingles that two texts share cancel out between their sketches, so that these
    differ in no more bits than there are shingles in only one of the texts.
    """
    bit = (elements >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
    odd = np.bincount(text * SKETCH_BITS + bit, minlength=n * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def described(texts: list[str]) -> pd.DataFrame:
    """Each text's number of shingles, sketch and band hashes; no bands for a text without words."""
    elements, text = counted(texts)
    n = len(texts)
    size = np.bincount(text, minlength=n)
    found = bands(signatures(elements, text, n))
    return pd.DataFrame({"size": size, "sketch": list(sketches(elements, text, n)), "bands": [b if k else b[:0] for b, k in zip(found, size)]})


def signed(docs: DataFrame) -> DataFrame:
    """One narrow row per document: doc_id, key (a hash of the text), size, sketch, bands."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for texts in groups_by_size(frame.pop("text"), CHARS_AT_ONCE):
                ids = frame.iloc[done : done + len(texts)].reset_index(drop=True)
                yield pd.concat([ids, described(texts)], axis=1)
                done += len(texts)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(whole_id(), F.xxhash64(text).alias("key"), text.alias("text"))
    return with_null_ids(rows.mapInPandas(run, "doc_id long, key long, size int, sketch array<long>, bands array<long>"))


def with_firsts(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of text keys: in each band, all texts with one of them.

    A group of any size gives only as many pairs as it has texts. Every band orders
    the keys anew, so that a group meets as many different members as it has bands.
    """
    buckets = rows.select("key", F.explode("bands").alias("band")).distinct()
    place = F.col("key").bitwiseXOR(F.col("band"))
    firsts = buckets.groupBy("band").agg(F.min(place).alias("place"), F.count("*").alias("n")).where("n > 1")
    firsts = firsts.select("band", F.col("place").bitwiseXOR(F.col("band")).alias("first"))
    pairs = buckets.join(firsts, "band").where("key <> first")
    return pairs.select(F.least("key", "first").alias("a"), F.greatest("key", "first").alias("b")).distinct()


def may_be_similar(similarity: float) -> Column:
    """False where the sketches of a and b differ in more bits than two similar texts have shingles of their own."""
    words = (F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_BITS // 64))
    return reduce(add, words) * (1 + similarity) <= (F.col("size_a") + F.col("size_b")) * (1 - similarity) + ROUNDING


def with_room(pairs: DataFrame, keys: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) without those that the sketches in ``keys`` rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(keys.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.where(may_be_similar(similarity)).select("a", "b")


def texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The text of each of the keys: key, text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64(text).alias("key"), text.alias("text")).join(keys, "key", "left_semi").dropDuplicates(["key"])


def links(docs: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of the pairs (a, b) of text keys whose texts are similar enough."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), PAIRS_AT_ONCE):
                part = frame.iloc[start : start + PAIRS_AT_ONCE]
                alike = similarities(part["text_a"].tolist(), part["text_b"].tolist()) >= similarity
                yield part.loc[alike, ["a", "b"]]

    pairs = stored(pairs, "candidate-pairs")
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    with_b = pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def counter(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall on each counter."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for frame in frames:
            for group in groups_by_size(frame["text"], CHARS_AT_ONCE):
                total += np.bincount(counter(counted(group)[0]), minlength=COUNTERS)
        (used,) = np.nonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    def together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for frame in frames:
            total[frame["counter"].to_numpy()] = frame["n"]
        yield pd.DataFrame({"counts": [total.tobytes()]})

    found = texts.select("text").mapInPandas(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    # one value of 8 MB instead of a row for every counter, which would take far more of the driver's memory
    row = found.repartition(1).mapInPandas(together, "counts binary").first()
    return np.frombuffer(row[0], np.int64) if row else np.zeros(COUNTERS, np.int64)


def rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each text (key, root, text): key, root, size, rest, element.

    ``size`` counts the text's shingles, ``rest`` those from this one on, rarest
    first. Texts can only be similar enough if the first shingle that they share
    leaves a rest of ``similarity`` times the size in both.
    """
    counts = shingle_counts(texts)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = 0
            for group in groups_by_size(frame["text"], CHARS_AT_ONCE):
                elements, text = counted(group)
                order = np.lexsort((elements, counts[counter(elements)], text))
                elements, text = elements[order], text[order]
                sizes = np.bincount(text, minlength=len(group))
                rest = np.cumsum(sizes)[text] - np.arange(len(text))
                rare = rest >= similarity * sizes[text] - ROUNDING
                owner = frame.iloc[done + text[rare]]
                yield pd.DataFrame(
                    {"key": owner["key"].to_numpy(), "root": owner["root"].to_numpy(), "size": sizes[text[rare]], "rest": rest[rare], "element": elements[rare].view(np.int64)}
                )
                done += len(group)

    return texts.select("key", "root", "text").mapInPandas(run, "key long, root long, size int, rest int, element long")


def across_classes(texts: DataFrame, keys: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of the texts (key, root, text) with different roots, among them all that are similar enough.

    ``keys`` holds the texts' sketches.
    """
    rare = stored(rarest_shingles(texts, similarity), "rare-shingles")
    # the shorter text of a pair must have the shared shingle even earlier
    early = F.col("rest") * (1 + similarity) >= 2 * similarity * F.col("size") - ROUNDING
    by_root = rare.groupBy("element", "root").agg(F.count("*").alias("n"), F.max(early).alias("early"))
    # a large class isn't paired with itself: its members only meet those of other classes
    largest = by_root.groupBy("element").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("roots"), F.max("early").alias("early"))
    largest = largest.where("roots > 1 and early").select("element", "largest")
    shared = rare.join(largest, "element").withColumn("outside", F.col("root") != F.col("largest")).drop("largest")
    shared = stored(shared.join(keys.select("key", "sketch"), "key"), "shared-shingles")
    meets = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    short = shared.where(early).select("element", F.explode(meets).alias("outside"), *(F.col(c).alias(f"{c}_a") for c in ("key", "root", "size", "rest", "sketch")))
    long = shared.select("element", "outside", *(F.col(c).alias(f"{c}_b") for c in ("key", "root", "size", "rest", "sketch")))
    both = short.join(long, ["element", "outside"]).where("root_a <> root_b and size_a <= size_b")
    both = both.where(F.least("rest_a", "rest_b") * (1 + similarity) >= similarity * (F.col("size_a") + F.col("size_b")) - ROUNDING)
    both = both.where(may_be_similar(similarity))
    return both.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()


def roots_of(docs: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """For every text key that is linked to another, the least key of its class: node, root."""
    keys = stored(rows.select("key", "size", "sketch", "bands").dropDuplicates(["key"]), "text-keys")
    roots = components(links(docs, with_room(with_firsts(keys), keys, similarity), similarity))
    buckets = keys.join(roots.withColumnRenamed("node", "key"), "key", "left")
    buckets = buckets.select("key", F.coalesce("root", "key").alias("root"), F.explode("bands").alias("band"))
    divided = buckets.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    unsettled = stored(buckets.join(divided, "band").select("key", "root").distinct(), "unsettled-keys")
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text").join(unsettled, "key").dropDuplicates(["key"])
    texts = stored(texts, "unsettled-texts")
    return components(links(texts, across_classes(texts, keys, similarity), similarity).union(roots))


def classified(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: doc_id, key (a hash of its text), root, class_id, class_size.

    Equal texts and texts linked by a weighted similarity of ``similarity`` or more
    over shingles of five words share a class, directly or through others. ``root``
    is the class's least key, ``class_id`` its least doc_id. Null texts count as
    empty, and all empty texts are equal.
    """
    rows = stored(signed(docs), "signatures")
    roots = roots_of(docs, rows, similarity)
    named = rows.select("doc_id", "key").join(roots.withColumnRenamed("node", "key"), "key", "left")
    named = stored(named.select("doc_id", "key", F.coalesce("root", "key").alias("root")), "classes")
    # stored, so that the join can split a class with very many documents
    classes = stored(named.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")), "class-sizes")
    return named.join(classes, "root").select("doc_id", "key", "root", "class_id", "class_size")


def one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, all columns, without those that repeat another: of each class the least doc_id stays."""
    doc_id, text = F.coalesce("doc_id", F.lit(NO_ID)), F.coalesce("text", F.lit(""))
    kept = classified(docs, similarity).groupBy("root").agg(F.min(F.struct(doc_id.alias("id"), "key")).alias("k")).select("k.*")
    wrapped = docs.select(F.struct("*").alias("row"), doc_id.alias("id"), F.xxhash64(text).alias("key"))
    return wrapped.join(kept, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select("row.*")


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classified(documents(spark, data_dir)).drop("key", "root")

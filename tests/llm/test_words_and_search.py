"""Likelihood, ranked search and periodic runs against plain versions of their rules, on small texts made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows, spark_rows
from ledgerloom.llm import likelihood, repetitions, search
from ledgerloom.llm.lattice import Lattice

BIG = 2**60 + 1
# nulls, empty and blank texts, repeated rows and ids, ids beyond a double's precision, a text without spaces, other scripts
ODD = [
    (1, None, None),
    (None, "No id HERE at all", "en"),
    (BIG, "no id here at ALL", None),
    (2, "", "en"),
    (3, " \n\t ", "en"),
    (4, "la la la la la la la la la la la la la end", "xx"),
    (4, "la la la la la la la la la la la la la end", "xx"),
    (5, "größe 日本語の文章 x y Größe", "de"),
    (6, "z" * 5000, "de"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, lang, 1, "w", 2) for i, t, lang in ODD], "doc_id long, text string, lang string, n long, word string, total long")


def test_lattice_sums_over_all_spellings():
    pieces = [b" ", b" a", b"a", b"b", b"ab", b" ab", b"ba", b"aba"]
    logs = np.log(np.arange(1, 9) / 36)
    weight = dict(zip(pieces, np.arange(1, 9) / 36))

    def spellings(text):
        if not text:
            yield []
        for end in range(1, len(text) + 1):
            if text[:end] in weight:
                yield from ([text[:end], *rest] for rest in spellings(text[end:]))

    lattice, words = Lattice(pieces, logs), [b"ab", b"", b"abab", b"a", b"babab", b"ac"]
    ways = {w: [(s, math.prod(weight[p] for p in s)) for s in spellings(b" " + w)] for w in words}
    assert np.allclose(np.exp(lattice.likelihoods(words)), [sum(x for _, x in ways[w]) for w in words])
    uses = Counter()
    for w in words[:-1]:
        for s, x in ways[w]:
            for p in s:
                uses[p] += x / sum(y for _, y in ways[w])
    assert np.allclose(lattice.uses(words[:-1]), [uses[p] for p in pieces])


def test_likelihood_counts_equal_plain_ones(spark, odd):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    learn = F.coalesce(F.col("doc_id") != 5, F.lit(True))
    cols = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    got = likelihood.scored(odd, learn, model)
    assert got.where("score >= 0 or isnan(score) or score is null").count() == 0
    tokens = [(i, [*likelihood.words_of((t or "").encode()), b""]) for i, t, _ in ODD]
    seen = Counter(w for i, ws in tokens if i != 5 for w in ws)
    total = seen.total()
    want = [(i, len(ws), sum(w in seen for w in ws), total, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws)) for i, ws in tokens]
    assert_same_rows(spark_rows(got.select(*cols))[1], want)
    assert likelihood.scored(odd, F.lit(False), model).where("score < 0 and n_known = 0").count() == len(ODD)
    assert likelihood.scored(odd.limit(0), learn, model).count() == 0


def test_likelihood_adds_up_to_one(spark):
    """Over every possible next word, chances can't exceed 1: those of the known words stay below it."""
    rows = [(i, t, "en") for i, t in enumerate(["a b a c", "b b a d", "a", "c e"])]
    docs = spark.createDataFrame(rows + [(10 + i, w, "en") for i, w in enumerate("abcde")], "doc_id long, text string, lang string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    one_word = likelihood.scored(docs, F.col("doc_id") < 10, model).where("doc_id >= 10")
    end = (4 + 1) / (11 + 4 + 2)
    assert 0.5 < sum(10**r.score for r in one_word.collect()) / (end * (1 - end)) <= 1


def test_search_equals_sql(spark, small_dir):
    cols, got = spark_rows(search.benchmark_search(spark, small_dir))
    assert got and all(r[1] <= 10 for r in got)
    assert_same_rows(got, duckdb_rows(search.BENCHMARK_SEARCH_SQL, small_dir, cols))


def test_search_of_odd_rows(spark, odd, monkeypatch):
    items = spark.createDataFrame([(1, "ID all"), (1, "ID all"), (1, "la"), (2, None), (None, "größe"), (3, "nothing of it")], "item_id long, text string")
    rows = {tuple(r)[:3] for r in search.ranked(odd, items).collect()}
    assert rows == {(1, 1, None), (1, 2, BIG), (1, 1, 4), (1, 2, 4), (None, 1, 5)}
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)  # several blocks give the same
    assert {tuple(r)[:3] for r in search.ranked(odd, items).collect()} == rows
    assert search.ranked(odd, items.limit(0)).count() == search.ranked(odd.limit(0), items).count() == 0


def test_shared_nodes_cover_each_query_once():
    rng = random.Random(5)
    queries = [{t for t in range(30) if rng.random() < 0.4} for _ in range(20)]
    pairs, parts = search.sharing_graph(queries, 30)

    def terms(node):
        return [node] if node < 30 else terms(pairs[node - 30][0]) + terms(pairs[node - 30][1])

    assert [sorted(t for n in nodes for t in terms(n)) for nodes in parts] == [sorted(q) for q in queries]
    assert len(pairs) + sum(map(len, parts)) < sum(map(len, queries))


def plain_runs(words):
    """Every run by comparing all words one period apart, shortest periods first."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(repetitions.SHORTEST, 2 * period):
                    runs.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def test_runs_equal_plain_ones(spark):
    rng, texts = random.Random(3), []
    for kinds in (1, 2, 3, 50):
        for n in (0, 1, 11, 12, 40, 300):
            words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
            texts.append(words)
            if n > 20:
                start, period = rng.randrange(n // 2), rng.randint(1, n // 6)
                texts.append(words[:start] + [words[start + i % period] for i in range(n - start)])
    docs = spark.createDataFrame([(i, "\t".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    for row in repetitions.periodic_runs(docs).collect():
        words = texts[row.doc_id]
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        repeats = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_runs_of_one_text_among_very_many():
    text = np.arange(40) % 7
    found = repetitions.runs_in([np.zeros(0, np.int64)] * 45 + [text] + [np.arange(3)] * 100)
    assert [int(x[0]) for x in found] == [45, 0, 40, 7]


def test_texts_that_are_alike_make_no_run():
    long, short = np.arange(200), np.arange(20)
    assert [len(x) for x in repetitions.runs_in([long, short, short, short, short[:9]])] == [0] * 4


def test_run_summary_of_odd_rows(spark, odd):
    rows = repetitions.run_summary(odd).collect()
    assert sorted((r.doc_id or 0, r.n_runs) for r in rows) == sorted((i or 0, int(i == 4)) for i, _, _ in ODD)
    assert {(r.start, r.length, r.period, r.exponent_milli) for r in rows if r.n_runs} == {(0, 13, 1, 13000)}
    assert repetitions.run_summary(odd.limit(0)).count() == 0

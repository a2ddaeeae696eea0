"""Quality filtering by weak supervision.

Simple rules vote for or against a document or abstain. Expectation-maximisation
over the corpus estimates how far each rule can be trusted, without labels, and
the posterior probability of good quality decides instead of an all-must-pass
list. Only counts of vote patterns, at most 3 to the number of rules, reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.stored import documents, stored

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def letters_removed(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def repeated_words(hashes: Column) -> Column:
    """How many words stand in a window of five that occurs twice or more, the first one included.

    Windows are sorted by hash, so that equal ones lie side by side; what they
    cover is then summed in text order. The cost is n log n in the text's words.
    """
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.struct(F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))).alias("h"), i.alias("at")))
    return F.when(F.size(hashes) >= WINDOW, F.sort_array(windows))


def covered(windows: Column) -> Column:
    twice = F.filter(
        windows,
        lambda w, i: F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(windows, i - 1)["h"] == w["h"], F.lit(False)),
    )
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    total = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w["at"])),
        start,
        lambda s, at: F.struct(at.alias("last"), (s["words"] + F.least(F.lit(WINDOW), at - s["last"])).alias("words")),
    )["words"]
    return F.coalesce(total, F.lit(0).cast("long"))


def measured(docs: DataFrame) -> DataFrame:
    """What the rules look at, per document; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: letters_removed(x, SPACES) != ""))
    rows = rows.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: letters_removed(w, SYMBOLS) == "")).cast("long").alias("n_bare_symbols"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    rows = rows.withColumn("windows", repeated_words(F.col("hashes")))
    return rows.select(
        "doc_id",
        "n_words",
        F.length(letters_removed(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(letters_removed(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        "n_dup_lines",
        covered(F.col("windows")).alias("n_repeat_words"),
        "n_lines",
        "n_bare_symbols",
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_upper"),
        F.length(F.regexp_replace("text", r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
        F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct_words"),
    )


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good quality, -1 against, 0 to abstain. A share of nothing abstains."""

    def vote(bad: Column, good: Column | None = None) -> Column:
        cast = F.when(bad, -1)
        return (cast if good is None else cast.when(good, 1)).otherwise(0)

    words, chars = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    symbols = F.col("n_symbols") / chars
    capitals = F.col("n_upper") / F.nullif(F.col("n_letters"), F.lit(0))
    repeats = F.col("n_repeat_words") / words
    length = chars / words
    return {
        "symbols": vote(symbols > 0.1, symbols < 0.02),
        "bare_symbols": vote(F.col("n_bare_symbols") / words > 0.1),
        "capitals": vote(capitals > 0.5, capitals < 0.2),
        "repeated_words": vote(repeats > 0.15, repeats < 0.05),
        "repeated_lines": vote(F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)) > 0.3),
        "variety": vote(F.col("n_distinct_words") / F.sqrt(words) < 1.5),
        "letters": vote(F.col("n_letters") / chars < 0.7),
        "word_length": vote((length < 2) | (length > 15)),
    }


#: Starting shares of votes against, abstentions and votes for, in good and in poor documents.
START = ((0.02, 0.49, 0.49), (0.3, 0.35, 0.35))


def rule_weights(patterns: list[tuple[tuple[int, ...], int]], prior: float = 0.8, steps: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the log odds of good quality before any vote, and what each rule's
    vote (-1, 0 or 1) adds to them. A rule is trusted as far as its votes differ
    between the two classes that all rules together tell apart. The starting
    shares settle which class is the good one, and as pseudo-counts they keep
    the weights of rare votes finite.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    good, weight = prior, 10.0
    shares = [[list(START[c]) for c in (0, 1)] for _ in range(n_rules)]

    def added() -> list[dict[int, float]]:
        return [{v: math.log(g[v + 1] / b[v + 1]) for v in (-1, 0, 1)} for g, b in shares]

    for _ in range(steps):
        gains, start = added(), math.log(good / (1 - good))
        seen = [[[weight * x for x in START[c]] for c in (0, 1)] for _ in range(n_rules)]
        mass, rows = weight * prior, weight
        for pattern, n in patterns:
            odds = start + sum(gain[v] for gain, v in zip(gains, pattern))
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            mass, rows = mass + n * p, rows + n
            for votes_of, v in zip(seen, pattern):
                votes_of[0][v + 1] += n * p
                votes_of[1][v + 1] += n * (1 - p)
        good = mass / rows
        shares = [[[x / sum(votes_of) for x in votes_of] for votes_of in both] for both in seen]
    return math.log(good / (1 - good)), added()


def judged(docs: DataFrame, least_posterior: float = 0.5) -> DataFrame:
    """Each document's measures, ``base_failed``, the posterior ``quality`` and the verdict ``kept``.

    Documents under ten words or with over a fifth of their words in repeated
    windows fail outright. An empty table gives an empty result; repeated rows
    each get the same verdict.
    """
    rows = stored(measured(docs), "quality-measures")
    rules = votes()
    cast = rows.select("*", *(c.alias(f"vote_{k}") for k, c in rules.items()))
    names = [f"vote_{k}" for k in rules]
    patterns = [(tuple(r[:-1]), r[-1]) for r in cast.groupBy(*names).count().collect()]
    start, weights = rule_weights(sorted(patterns))
    odds = F.lit(start)
    for name, gain in zip(names, weights):
        odds = odds + F.when(F.col(name) > 0, gain[1]).when(F.col(name) < 0, gain[-1]).otherwise(gain[0])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = cast.select("*", failed.alias("base_failed"), (1 / (1 + F.exp(-odds))).alias("quality"))
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= least_posterior)).alias("kept"),
        "quality",
        *names,
    )


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on every document."""
    return judged(documents(spark, data_dir))

"""Text as small letter codes and packed trigrams, the common ground of the character language models.

A letter, lower-cased, has a code from 1 to 63, and any run of other signs is a single 0.
Three codes pack into one number below 2**18, which bounds every count table and model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 6
CODES = 1 << BITS
TRIGRAMS = CODES**3


@cache
def code_table() -> np.ndarray:
    """The code of every code point. a-z have codes of their own; all other letters share 27 to 63."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x30000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def coded(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter codes of all texts one after another, each text closed by a 0, and where each text starts."""
    texts = list(texts)
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    codes = code_table()[points]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    ends = np.cumsum(sizes)
    keep[ends - 1] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], kept_before[np.concatenate([[0], ends[:-1]])] if len(texts) else np.zeros(0, np.int64)


def trigrams(codes: np.ndarray) -> np.ndarray:
    """At each code, the packed trigram that ends there; before the start stands a 0."""
    wide = np.concatenate([np.zeros(2, np.int32), codes.astype(np.int32)])
    return wide[:-2] << 2 * BITS | wide[1:-1] << BITS | wide[2:]


def groups_by_size(texts: Iterable[str], most: int = 4_000_000) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``most`` characters, which bounds what a worker holds at once."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def trigram_counts(docs: DataFrame) -> DataFrame:
    """Over all rows of (label, text): how often each letter trigram occurs under each label.

    Every Python worker adds up dense counts and passes on one row per trigram and label.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for label, texts in frame.groupby("label")["text"]:
                total = totals.setdefault(label, np.zeros(TRIGRAMS, np.int64))
                for group in groups_by_size(texts):
                    total += np.bincount(trigrams(coded(group)[0]), minlength=TRIGRAMS)
        for label, total in totals.items():
            (found,) = np.nonzero(total)
            yield pd.DataFrame({"label": label, "trigram": found, "n": total[found]})

    counts = docs.where("text is not null and label is not null").select("label", "text").mapInPandas(run, "label string, trigram int, n long")
    return counts.groupBy("label", "trigram").agg(F.sum("n").alias("n"))


class KneserNey:
    """An interpolated Kneser-Ney trigram model, kept as sorted trigram codes with their log probabilities.

    ``pairs`` and ``backoff`` give the log probability of any other trigram.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, discount: float = 0.75):
        order = np.argsort(codes)
        self.codes, counts = codes[order].astype(np.int64), counts[order].astype(float)
        before, last = self.codes >> BITS, self.codes & (CODES - 1)
        context = np.bincount(before, counts, CODES**2)
        kinds = np.bincount(before, minlength=CODES**2)
        # lower orders count in how many contexts a letter was seen, not how often
        pair_kinds = np.bincount(self.codes & (CODES**2 - 1), minlength=CODES**2).reshape(CODES, CODES).astype(float)
        single = (pair_kinds > 0).sum(0).astype(float)
        single = (single + 0.5) / (single + 0.5).sum()
        seen = pair_kinds.sum(1, keepdims=True)
        rest = np.where(seen > 0, discount * (pair_kinds > 0).sum(1, keepdims=True) / np.maximum(seen, 1), 1)
        pairs = (np.maximum(pair_kinds - discount, 0) / np.maximum(seen, 1) + rest * single).ravel()
        backoff = np.where(context > 0, discount * kinds / np.maximum(context, 1), 1)
        middle = before & (CODES - 1)
        chance = np.maximum(counts - discount, 0) / context[before] + backoff[before] * pairs[middle << BITS | last]
        self.log, self.pairs, self.backoff = np.log(chance), np.log(pairs), np.log(backoff)
        share = counts / counts.sum()
        #: mean and variance of a letter's surprise in the text the model was built from
        self.surprise = float(-(share * self.log).sum())
        self.spread = float((share * self.log**2).sum() - self.surprise**2)

    def table(self) -> np.ndarray:
        """The log probability of every trigram, for direct look-up."""
        every = np.arange(TRIGRAMS)
        full = self.backoff[every >> BITS] + self.pairs[every & (CODES**2 - 1)]
        full[self.codes] = self.log
        return full

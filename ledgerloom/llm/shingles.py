"""Hashed word shingles of many texts at once, and their weighted similarity."""

from __future__ import annotations

from functools import cache

import numpy as np

WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE), np.full(size, INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased word of all texts in order, and each text's number of words.

    A word is a run without white space. Its bytes are digits of a number, taken from running sums.
    """
    raw = np.frombuffer("\n".join(["", *texts, ""]).lower().encode("utf-8", "surrogatepass"), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    up, down = powers(1 << int(len(raw)).bit_length())
    total = np.cumsum(raw.astype(np.uint64) * up[: len(raw)], dtype=np.uint64)
    hashes = mixed((total[ends] - total[starts - 1]) * down[starts])
    sizes = np.fromiter((len(t.lower().encode("utf-8", "surrogatepass")) + 1 for t in texts), np.int64, len(texts))
    edges = np.searchsorted(starts, np.concatenate([[1], 1 + np.cumsum(sizes)]))
    return hashes, np.diff(edges)


def shingled(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text number of every shingle of five words; a shorter text is one shingle."""
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    ends = np.cumsum(counts)
    place = np.arange(len(words))
    left = ends[text] - place
    starts = np.flatnonzero((left >= WORDS) | ((counts[text] < WORDS) & (left == counts[text])))
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    for k in range(WORDS):
        total = total * BASE + np.where(left[starts] > k, padded[starts + k], np.uint64(k))
    return mixed(total), text[starts]


def counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles with their repeats told apart, so that plain set similarity weighs them by their counts.

    The n-th occurrence of a shingle in a text is an element of its own, the n-th unit of the shingle's weight.
    """
    hashes, text = shingled(texts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    place = np.arange(len(hashes))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    nth = place - np.maximum.accumulate(np.where(new, place, 0)) if len(place) else place
    return mixed(hashes + nth.astype(np.uint64) * INVERSE), text


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts over their shingles; 1 for two texts without words."""
    n = len(left)
    hashes, text = counted([*left, *right])
    sizes = np.bincount(text, minlength=2 * n)
    pair = text % max(n, 1)
    order = np.lexsort((hashes, pair))
    hashes, pair = hashes[order], pair[order]
    # an element is unique within its text, so one that both texts of a pair have stands there twice
    common = np.bincount(pair[1:][(hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])], minlength=n)
    union = sizes[:n] + sizes[n:] - common
    return np.where(union > 0, common / np.maximum(union, 1), 1.0)

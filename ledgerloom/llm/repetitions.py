"""Stretches of words that repeat periodically, such as looped boilerplate or a stuck generator's output.

A run is a longest stretch in which words one period apart are equal. For every
period q, a grid with a point every q words hits each run of that period, and how far
two stretches agree around the points i and i + q gives the run's ends.

That length is looked up, not counted: only suffixes at the places of a difference
cover are sorted. From any two places, both suffixes reach such places after a few
words, and from there the least value between their ranks, in a table of minima over
what neighbours in sorted order have in common, tells how far they agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import parts, raw
from ledgerloom.llm.shingles import mixed

#: Words in the shortest run. It must also hold its period twice.
SHORTEST = 12
#: Any two numbers have a shift below CYCLE that takes both, modulo CYCLE, into the cover.
CYCLE = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Bytes of text whose runs are searched together.
BYTES_AT_ONCE = 4_000_000


@cache
def shifts() -> np.ndarray:
    """For two places modulo CYCLE, the least shift that takes both into the cover."""
    inside = np.isin(np.arange(CYCLE), COVER)
    place = np.arange(CYCLE)
    both = inside[(place[:, None, None] + place) % CYCLE] & inside[(place[None, :, None] + place) % CYCLE]
    return both.argmax(2)


class CommonExtensions:
    """How many words are equal from two places on, for any two places of ``words``."""

    def __init__(self, words: np.ndarray):
        # the end of the words differs from all words, and so does each place beyond it
        self.words = np.concatenate([words, words.min(initial=0) - 1 - np.arange(2 * CYCLE)])
        places = np.arange(len(words) + CYCLE)
        sample = places[np.isin(places % CYCLE, COVER)]
        self.number = np.full(len(self.words) + 1, len(sample), np.int64)
        self.number[sample] = np.arange(len(sample))
        block = self.block_names(sample)
        # names of 1, 2, 4 ... blocks; the place after the last sample is a block that occurs once
        after = self.number[np.minimum(sample + CYCLE, len(self.words))]
        names, following = [np.append(block, -1)], [np.append(after, len(sample))]
        while len(np.unique(names[-1])) < len(sample) + 1:
            pair = names[-1] * (len(sample) + 2) + names[-1][following[-1]] + 1
            names.append(np.unique(pair, return_inverse=True)[1])
            following.append(following[-1][following[-1]])
        order = np.argsort(names[-1])
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        left, right, common = order[:-1], order[1:], np.zeros(len(sample), np.int64)
        for step in range(len(names) - 1, -1, -1):
            equal = (names[step][left] == names[step][right]) & (left != right)
            common += equal << step
            left, right = np.where(equal, following[step][left], left), np.where(equal, following[step][right], right)
        self.least = [common]  # of 1, 2, 4 ... neighbours in sorted order
        while 2 << len(self.least) <= 2 * len(common):
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def block_names(self, sample: np.ndarray) -> np.ndarray:
        """A number for the CYCLE words from each sampled place on, equal only for equal words."""
        seed = np.uint64(1)
        while True:
            total = np.zeros(len(sample), np.uint64) + seed
            for k in range(CYCLE):
                total = mixed(total + self.words[sample + k].astype(np.uint64))
            _, first, names = np.unique(total, return_index=True, return_inverse=True)
            same = sample[first][names]
            if all((self.words[sample + k] == self.words[same + k]).all() for k in range(CYCLE)):
                return names
            seed += np.uint64(1)  # two different blocks met in one hash

    def compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words are equal from a and b on, counted one by one up to ``most``."""
        equal = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            left = left[self.words[a[left] + equal[left]] == self.words[b[left] + equal[left]]]
            equal[left] += 1
            left = left[equal[left] < most[left]]
        return equal

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shift = shifts()[a % CYCLE, b % CYCLE]
        equal = self.compared(a, b, shift)
        far = np.flatnonzero(equal == shift)
        a, b = a[far] + shift[far], b[far] + shift[far]
        x, y = self.rank[self.number[a]], self.rank[self.number[b]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        power = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for p in np.unique(power):
            here = power == p
            blocks[here] = np.minimum(self.least[p][low[here]], self.least[p][high[here] - (1 << int(p))])
        more = blocks * CYCLE
        equal[far] += more + self.compared(a + more, b + more, np.full(len(far), CYCLE))
        return equal


def grid_pairs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points i and periods q up to half of ``longest`` with equal words at i and i + q."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for q in range(1, longest // 2 + 1):
        grid = words[::q]
        (hit,) = np.nonzero(grid[1:] == grid[:-1])
        if len(hit):
            places.append(hit * q)
            periods.append(np.full(len(hit), q))
    return np.concatenate(places), np.concatenate(periods)


def near_matches(words: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the words around i and i + q agree over half a shortest run, which they do in every run."""
    need = SHORTEST // 2
    beyond = words.min(initial=0) - 1 - np.arange(2 * need)  # differs from all words
    wide = np.concatenate([beyond[:need], words, beyond[need:]])
    sides = []
    for direction, first in ((1, 0), (-1, -1)):
        going, equal = np.ones(len(at), bool), np.zeros(len(at), np.int64)
        for k in range(need):
            a = at + need + first + direction * k
            going &= wide[a] == wide[np.minimum(a + period, len(wide) - 1)]
            equal += going
        sides.append(equal)
    return sides[0] + sides[1] >= need


def runs_in(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """All runs of texts given as word numbers: text, start, length and period, by text, start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # a number of its own after each text keeps runs from crossing into the next
    joined = np.concatenate([np.append(t, -1 - i) for i, t in enumerate(texts)])
    starts = np.cumsum(sizes + 1) - sizes - 1
    at, period = grid_pairs(joined, int(sizes.max(initial=0)))
    good = near_matches(joined, at, period)
    at, period = at[good], period[good]
    text = np.searchsorted(starts, at, "right") - 1
    inside = at + period < starts[text] + sizes[text]  # else the words are those of two texts
    at, period, text = at[inside], period[inside], text[inside]
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    # only texts with such matches are looked at further
    some = np.unique(text)
    closer = np.concatenate([joined[starts[i] : starts[i] + sizes[i] + 1] for i in some])
    new_starts = np.cumsum(sizes[some] + 1) - sizes[some] - 1
    at = at - starts[text] + new_starts[np.searchsorted(some, text)]
    after = CommonExtensions(closer).of(at, at + period)
    last = len(closer) - 1
    before = CommonExtensions(closer[::-1]).of(last - at + 1, last - at - period + 1)
    start, length = at - before, before + period + after
    good = (length >= SHORTEST) & (length >= 2 * period)
    start, length, period = start[good], length[good], period[good]
    # several grid points find the same run, and so do multiples of its period
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    owner = np.searchsorted(new_starts, start, "right") - 1
    order = np.lexsort((period, start))
    return some[owner][order], (start - new_starts[owner])[order], length[order], period[order]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text and the text without their repeats: doc_id, runs, collapsed.

    Words are separated by ASCII white space and numbered from 0. ``runs`` holds
    structs of start, length and period, by start and period. ``collapsed`` joins
    by single spaces the words that are in no run after its first period.

    Null, empty and blank texts have no runs and collapse to an empty text. Repeated
    rows have equal results, and an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, BYTES_AT_ONCE):
            number: defaultdict[bytes, int] = defaultdict(count().__next__)
            words = [t.split() for t in raw(part.column(0))]
            text, start, length, period = runs_in([np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in words])
            edges = np.searchsorted(text, np.arange(len(words) + 1))
            collapsed = []
            for i, found in enumerate(words):
                here = slice(edges[i], edges[i + 1])
                if edges[i] < edges[i + 1]:
                    change = np.zeros(len(found) + 1, np.int64)
                    np.add.at(change, start[here] + period[here], 1)
                    np.add.at(change, start[here] + length[here], -1)
                    found = [found[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                collapsed.append(b" ".join(found))
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], fields=list(RUN))
            columns = [part.column(1), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One narrow row per document: how many runs, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first counts, then the shorter period. Without runs its columns are null.
    """
    first_of_longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"), r.alias("run"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = periodic_runs(docs).select("doc_id", "runs", first_of_longest["run"].alias("longest"), F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )

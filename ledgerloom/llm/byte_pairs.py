"""Byte-pair encoding and decoding of a corpus with a pair occurrence index.

Texts are cut into pretokens, and each pretoken new to an Arrow batch is encoded
once. All new pretokens of a batch are merged together: an index maps every
mergeable pair to all its positions, the pairs are taken in ascending rank, and
each merge updates the lists of the pairs beside it.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.letters import groups_by_size
from ledgerloom.llm.stored import documents, whole_id, with_null_ids

#: How byte-level vocabularies cut text before merging: contractions, words, numbers, other signs, white space.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded pretokens that a Python worker keeps between batches; beyond it, it starts anew.
KEPT_PRETOKENS = 600_000

#: Ranks whose new occurrences are gathered before they are sorted into the index.
RANKS_AT_ONCE = 64


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, mapped to the byte.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def sorted_once(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


class BytePairCoder:
    """Encodes and decodes with the vocabulary and merges of a ``tokenizers`` byte-level BPE file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in self.added}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
        keys = self.pairs[:, 0] << 32 | self.pairs[:, 1]
        self.rank_of_key = np.argsort(keys)
        self.keys = keys[self.rank_of_key]
        self.cut_at_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.pretoken = regex.compile(PRETOKEN)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)  # of each known pretoken
        self.ids_text: list[str] = []
        self.decoded: list[bytes] = []

    def pretokens(self, text: str) -> list[str]:
        """The text's pretokens; added tokens such as an end-of-text mark stand alone."""
        if self.cut_at_added is None or not any(t in text for t in self.added):
            return self.pretoken.findall(text)
        parts = self.cut_at_added.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pretoken.findall(part))]

    def occurrences(self, ids: np.ndarray, at: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Of the pairs at these positions that can merge: rank << 32 | position."""
        left, right = ids[at], ids[following[at]]
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (left >= 0) & (right >= 0)
        return self.rank_of_key[found[known]] << 32 | at[known]

    def merge_all(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word, all words merged together through one pair occurrence index."""
        raw = np.frombuffer("\0".join([*words, ""]).encode(), np.uint8)
        sizes = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        marks = np.cumsum(sizes + 1) - 1
        ids = self.first[raw]
        ids[marks] = -1  # no merge crosses the end of a word
        following = np.arange(1, len(ids) + 1)
        before = np.arange(-1, len(ids) - 1)
        index: dict[int, list[np.ndarray]] = defaultdict(list)

        def put(new: np.ndarray) -> None:
            blocks = (new >> 32) // RANKS_AT_ONCE
            order = np.argsort(blocks, kind="stable")
            some, starts = np.unique(blocks[order], return_index=True)
            for block, part in zip(some.tolist(), np.split(new[order], starts[1:])):
                index[block].append(part)

        put(self.occurrences(ids, np.arange(len(ids) - 1), following))
        for block in range(len(self.pairs) // RANKS_AT_ONCE + 1):
            if block not in index:
                continue
            todo, later, beyond = sorted_once(np.concatenate(index.pop(block))), [], (block + 1) * RANKS_AT_ONCE << 32
            while len(todo):
                rank = int(todo[0]) >> 32
                end = np.searchsorted(todo, (rank + 1) << 32)
                at, todo = todo[:end] & 0xFFFFFFFF, todo[end:]
                left, right, merged = self.pairs[rank]
                nxt = following[at]
                there = (ids[at] == left) & (ids[nxt] == right)  # else an earlier merge took one of the two
                at, nxt = at[there], nxt[there]
                if left == right and len(at) > 1:  # in a run of equal tokens, every second pair merges
                    place = np.arange(len(at))
                    begins = np.concatenate([[True], at[1:] != nxt[:-1]])
                    every_second = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
                    at, nxt = at[every_second], nxt[every_second]
                if not len(at):
                    continue
                ids[at], ids[nxt] = merged, -2
                after = following[nxt]
                following[at], before[after] = after, at
                beside = before[at]
                new = self.occurrences(ids, np.concatenate([beside[beside >= 0], at]), following)
                if len(new):
                    soon = new < beyond
                    if soon.any():
                        todo = sorted_once(np.concatenate([todo, new[soon]]))
                        new = new[~soon]
                    later.append(new)
            if later:
                put(np.concatenate(later))
        left_over = ids >= 0
        counts = np.add.reduceat(left_over, np.concatenate([[0], marks[:-1] + 1])) if len(words) else []
        return np.split(ids[left_over], np.cumsum(counts)[:-1]) if len(words) else []

    def numbers(self, texts: Iterable[str]) -> list[array]:
        """The numbers of each text's pretokens, once all pretokens new to this worker are encoded."""
        if len(self.number) > KEPT_PRETOKENS:
            self.forget()
        cut = [array("I", map(self.number.__getitem__, self.pretokens(t))) for t in texts]
        new = list(islice(self.number, len(self.ids_text), None))
        merged = iter(self.merge_all([w for w in new if w not in self.added]))
        for word in new:
            ids = [self.added[word]] if word in self.added else next(merged).tolist()
            self.ids_text.append(",".join(map(str, ids)))
            self.decoded.append(b"".join(map(self.bytes_of.__getitem__, ids)))
        return cut

    def digests(self, texts: Iterable[str]) -> Iterator[tuple[int, str, str]]:
        """Of each text: the token count, the hash of its comma-joined ids and that of the decoded text."""
        for words in self.numbers(texts):
            ids = ",".join(map(self.ids_text.__getitem__, words))
            decoded = b"".join(map(self.decoded.__getitem__, words)).decode(errors="replace")
            yield ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    def encode(self, text: str) -> list[int]:
        (words,) = self.numbers([text])
        return [int(i) for w in words for i in self.ids_text[w].split(",")]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")


#: Characters of text whose new pretokens are merged at once; bounds a worker's memory.
CHARS_AT_ONCE = 24_000_000


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document with ``ids`` (its tokens) and ``decoded`` (the text they give back).

    ``vocabulary`` is the JSON text of a byte-level BPE file, a few MB at most.
    A null text counts as empty and gives no tokens.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = BytePairCoder(vocabulary)
        for frame in frames:
            ids = [coder.encode(t) for t in frame["text"]]
            yield frame[["doc_id"]].assign(ids=ids, decoded=[coder.decode(i) for i in ids])

    narrow = docs.select(whole_id(), F.coalesce("text", F.lit("")).alias("text"))
    return with_null_ids(narrow.mapInPandas(run, "doc_id long, ids array<int>, decoded string"))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its token count and hashes of its ids and of the decoded text.

    The ids themselves stay in the Python worker, which keeps the result narrow.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = BytePairCoder(vocabulary)
        for frame in frames:
            rows = [r for texts in groups_by_size(frame["text"], CHARS_AT_ONCE) for r in coder.digests(texts)]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.assign(doc_id=frame["doc_id"].array)[["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]]

    narrow = docs.select(whole_id(), F.coalesce("text", F.lit("")).alias("text"))
    return with_null_ids(narrow.mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def token_digests_of_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token digests of every document, by default with the byte-level file in ``TOKENIZER_DIR``."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_digests(documents(spark, data_dir), file.read())

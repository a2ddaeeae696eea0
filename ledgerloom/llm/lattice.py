"""Every way to spell words with the pieces of an existing subword vocabulary, many words at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of words in one table; bounds what a worker holds, and lets one call serve thousands of words.
CELLS = 1 << 20


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a ``sentencepiece`` model file that lower-case words can use, and their log weights.

    A word starts with a space, which files write as a mark of its own. Every single
    byte is a piece too, so that any word can be spelled. A unigram file's scores are
    log probabilities and stay as they are. A merge file's scores are ranks, and the
    weight of the piece of rank r is then 1 / (r + 1), as word frequencies fall.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        plain = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        if plain and b" " not in piece[1:] and not any(65 <= b <= 90 for b in piece):
            scores[piece] = model.get_score(i)
    ranks = bool(scores) and min(scores.values()) < -1000
    logs = {p: -float(np.log(1 - s)) if ranks else s for p, s in scores.items()}
    least = min(logs.values(), default=0.0)
    for b in range(256):
        logs.setdefault(bytes([b]), least)
    weights = np.array(list(logs.values()))
    return list(logs), weights - np.logaddexp.reduce(weights)


def tables(words: Sequence[bytes]) -> Iterator[np.ndarray]:
    """The numbers of the words, longest first, in parts of about CELLS bytes with a common table width."""
    order = np.argsort([-len(w) for w in words], kind="stable")
    start = 0
    while start < len(order):
        rows = max(1, CELLS // (len(words[order[start]]) + 2))
        yield order[start : start + rows]
        start += rows


class Lattice:
    """Pieces with log weights, kept as a tree over their bytes."""

    def __init__(self, pieces: Sequence[bytes], logs: np.ndarray):
        children: list[dict[int, int]] = [{}, {}]  # node 0 is a dead end, node 1 the root
        ends: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            node = 1
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            ends[node] = number
        self.next = np.zeros((len(children), 256), np.int32)
        for node, below in enumerate(children):
            self.next[node, list(below)] = list(below.values())
        self.piece = np.full(len(children), len(pieces), np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.longest = max(map(len, pieces), default=0)
        self.weigh(logs)

    def weigh(self, logs: np.ndarray) -> None:
        self.size = len(logs)
        self.log = np.append(logs, -np.inf)[self.piece]  # by node; no piece ends at most of them

    def forward(self, letters: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Log weight of all spellings of each word's first d bytes, in row d.

        ``letters`` holds a word in each column, longest first, and ``alive[d]`` words have d bytes or more.
        """
        total = np.full((len(letters) + 1, letters.shape[1]), -np.inf)
        total[0] = 0
        for d in range(len(letters)):
            for end, node in self.steps(letters, alive, d):
                n = len(node)
                np.logaddexp(total[end, :n], total[d, :n] + self.log[node], out=total[end, :n])
        return total

    def steps(self, letters: np.ndarray, alive: np.ndarray, d: int) -> Iterator[tuple[int, np.ndarray]]:
        """For pieces from byte d on: where they end, and the node that each word has reached there."""
        node = np.ones(alive[min(d + 1, len(letters))], np.int32)
        for end in range(d + 1, min(d + self.longest, len(letters)) + 1):
            node = self.next[node[: alive[end]], letters[end - 1, : alive[end]]]
            if not node.any():
                return
            yield end, node

    def laid_out(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, longest first, as columns of bytes behind a space; how many reach each row; their sizes."""
        sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        high = int(sizes[0])
        letters = np.frombuffer(b"".join((b" " + w).ljust(high, b"\0") for w in words), np.uint8).reshape(-1, high)
        alive = len(words) - np.searchsorted(sizes[::-1], np.arange(high + 1))
        return np.ascontiguousarray(letters.T), alive, sizes

    def likelihoods(self, words: Sequence[bytes]) -> np.ndarray:
        """The log of the summed weights of all spellings of each word."""
        result = np.zeros(len(words))
        for part in tables(words):
            letters, alive, sizes = self.laid_out([words[i] for i in part])
            result[part] = self.forward(letters, alive)[sizes, np.arange(len(part))]
        return result

    def uses(self, words: Sequence[bytes]) -> np.ndarray:
        """How often each piece is used in the words, every spelling counted by its share."""
        found = np.zeros(self.size + 1)
        for part in tables(words):
            letters, alive, sizes = self.laid_out([words[i] for i in part])
            before = self.forward(letters, alive)
            after = np.full_like(before, -np.inf)
            columns = np.arange(len(part))
            whole = before[sizes, columns]
            after[sizes, columns] = 0
            for d in range(len(letters) - 1, -1, -1):
                for end, node in self.steps(letters, alive, d):
                    n = len(node)
                    rest = self.log[node] + after[end, :n]
                    np.logaddexp(after[d, :n], rest, out=after[d, :n])
                    found += np.bincount(self.piece[node], np.exp(before[d, :n] + rest - whole[:n]), self.size + 1)
        return found[:-1]

"""Keccak-256 over many messages at once, in NumPy.

Spark has no Keccak, and the Python standard library only offers SHA3-256,
which pads differently. The permutation below follows the published
Keccak-f[1600] specification: every table (round constants, rotation offsets,
lane permutation) is generated from the rules in the specification rather
than typed in. With pad byte 0x06 the same sponge is SHA3-256, which the tests
use to check the permutation against ``hashlib``.

Hashing is vectorised over a batch: all messages with the same number of rate
blocks are absorbed together, lane by lane, so one Arrow batch costs a few
dozen NumPy operations per round rather than a Python loop per row.
"""

from __future__ import annotations

import numpy as np

RATE_BYTES = 136  # 1088-bit rate of Keccak-256
_LANES_IN_RATE = RATE_BYTES // 8
_MASK64 = (1 << 64) - 1


def _round_constants() -> list[int]:
    """The 24 iota constants, from the degree-8 LFSR of the specification."""
    out = []
    r = 1
    for _ in range(24):
        c = 0
        for j in range(7):
            r = ((r << 1) ^ ((r >> 7) * 0x71)) & 0xFF
            if r & 2:
                c ^= 1 << ((1 << j) - 1)
        out.append(c)
    return out


def _rho_pi() -> list[tuple[int, int, int]]:
    """(source lane, target lane, rotation) for the combined rho and pi steps.

    Walks the 24 non-origin lanes along (x, y) -> (y, 2x + 3y); lane t on the
    walk is rotated by (t + 1)(t + 2) / 2 bits. Lane (x, y) is index x + 5y.
    """
    steps = []
    x, y = 1, 0
    for t in range(24):
        nx, ny = y, (2 * x + 3 * y) % 5
        steps.append((x + 5 * y, nx + 5 * ny, ((t + 1) * (t + 2) // 2) % 64))
        x, y = nx, ny
    return steps


_RC = [np.uint64(c) for c in _round_constants()]
_RHO_PI = _rho_pi()


def _rol(a: np.ndarray, s: int) -> np.ndarray:
    if s == 0:
        return a
    return (a << np.uint64(s)) | (a >> np.uint64(64 - s))


def _permute(lanes: list[np.ndarray]) -> list[np.ndarray]:
    """Keccak-f[1600] on 25 lane vectors (each of shape (n,), uint64)."""
    a = lanes
    for rc in _RC:
        # theta
        c = [a[x] ^ a[x + 5] ^ a[x + 10] ^ a[x + 15] ^ a[x + 20] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rol(c[(x + 1) % 5], 1) for x in range(5)]
        a = [a[i] ^ d[i % 5] for i in range(25)]
        # rho and pi
        b = list(a)
        for src, dst, rot in _RHO_PI:
            b[dst] = _rol(a[src], rot)
        # chi
        a = [
            b[i] ^ (~b[(i % 5 + 1) % 5 + 5 * (i // 5)] & b[(i % 5 + 2) % 5 + 5 * (i // 5)])
            for i in range(25)
        ]
        # iota
        a[0] = a[0] ^ rc
    return a


def _sponge(messages: list[bytes], pad: int) -> list[bytes]:
    n = len(messages)
    out: list[bytes | None] = [None] * n
    by_blocks: dict[int, list[int]] = {}
    for i, m in enumerate(messages):
        by_blocks.setdefault(len(m) // RATE_BYTES + 1, []).append(i)
    for blocks, idx in by_blocks.items():
        buf = np.zeros((len(idx), blocks * RATE_BYTES), dtype=np.uint8)
        for row, i in enumerate(idx):
            m = messages[i]
            buf[row, : len(m)] = np.frombuffer(m, dtype=np.uint8)
            buf[row, len(m)] ^= pad
        buf[:, -1] ^= 0x80
        words = buf.view("<u8").reshape(len(idx), blocks, _LANES_IN_RATE)
        lanes = [np.zeros(len(idx), dtype=np.uint64) for _ in range(25)]
        for blk in range(blocks):
            for k in range(_LANES_IN_RATE):
                lanes[k] = lanes[k] ^ words[:, blk, k]
            lanes = _permute(lanes)
        digest = np.stack(lanes[:4], axis=1).astype("<u8").view(np.uint8).reshape(len(idx), 32)
        for row, i in enumerate(idx):
            out[i] = digest[row].tobytes()
    return out


def keccak256_many(messages: list[bytes]) -> list[bytes]:
    """Keccak-256 (original 0x01 padding) of each message."""
    return _sponge(messages, 0x01)


def sha3_256_many(messages: list[bytes]) -> list[bytes]:
    """SHA3-256 (0x06 padding) of each message; the same permutation."""
    return _sponge(messages, 0x06)


def checksum_hex40(lower_hex: list[str]) -> list[str]:
    """EIP-55 mixed-case spelling of lower-case 40-digit addresses.

    A letter is upper-cased when the matching nibble of Keccak-256 of the
    lower-case ASCII text is 8 or more.
    """
    if not lower_hex:
        return []
    digests = keccak256_many([s.encode("ascii") for s in lower_hex])
    d = np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(len(lower_hex), 32)
    nibbles = np.empty((len(lower_hex), 64), dtype=np.uint8)
    nibbles[:, 0::2] = d >> 4
    nibbles[:, 1::2] = d & 0x0F
    chars = np.frombuffer("".join(lower_hex).encode("ascii"), dtype=np.uint8).reshape(len(lower_hex), 40).copy()
    upper = (chars >= ord("a")) & (nibbles[:, :40] >= 8)
    chars[upper] -= 32
    return ["0x" + row.tobytes().decode("ascii") for row in chars]


COUNTER_SALT = b"COUNTER_SALT"  # salt whose hash prefixes every counter-term preimage
_SALT_HASH = keccak256_many([COUNTER_SALT])[0]


def counter_term_hex(term_digits: list[bytes]) -> list[str]:
    """'0x' + Keccak-256(Keccak-256('COUNTER_SALT') || term bytes) per term."""
    if not term_digits:
        return []
    return ["0x" + h.hex() for h in keccak256_many([_SALT_HASH + t for t in term_digits])]

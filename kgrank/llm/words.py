"""Word and shingle hashes of whole texts, computed on byte arrays.

Words are the runs between ASCII white space, with A-Z lower-cased.  A word's
64-bit hash does not depend on where it stands, so long texts are hashed piece
by piece and need little memory.
"""

from __future__ import annotations

import numpy as np

_PIECE = 1 << 20
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True
_CODE = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODE[65:91] = _CODE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
_K1, _K2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _K1
    h = (h ^ (h >> np.uint64(27))) * _K2
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_POWERS.get("up", ())):
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _UNBASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def _piece_hashes(raw: np.ndarray) -> np.ndarray:
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = _GAP[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODE[raw] * up[: len(raw)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(raw) <= _PIECE:
        return _piece_hashes(raw)
    found, at = [], 0
    while at < len(raw):
        cut = at + _PIECE
        if cut < len(raw):
            gaps = np.flatnonzero(_GAP[raw[cut:]][:_PIECE])
            while not len(gaps) and cut < len(raw):  # one word longer than a piece
                cut += _PIECE
                gaps = np.flatnonzero(_GAP[raw[cut:cut + _PIECE]])
            cut += int(gaps[0]) if len(gaps) else 0
        found.append(_piece_hashes(raw[at:cut]))
        at = cut
    return np.concatenate(found)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A shorter text gives its whole word sequence as one; a text without words none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    acc = words[:n]
    for k in range(1, size):
        acc = mix(acc) + words[k:k + n]
    return np.unique(mix(acc * np.uint64(2 * size + 1)))

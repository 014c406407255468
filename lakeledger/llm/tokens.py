"""Words of Arrow text columns as numpy arrays.

Text is cut into pieces of bounded size, so a task's memory does not grow with the
longest text. A word is a maximal run of ASCII letters, digits and non-ASCII bytes;
A-Z count as a-z. On request, words end at non-ASCII punctuation, too, and each character of a script
that puts no spaces between words is a word. Each word has a 64-bit hash that depends on its bytes alone, and
so does any part of a word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1

_bytes = np.arange(256)
LETTER = ((_bytes >= 97) & (_bytes <= 122)) | ((_bytes >= 65) & (_bytes <= 90)) | (_bytes >= 128)
IN_WORD = LETTER | ((_bytes >= 48) & (_bytes <= 57))
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


# Thai to Tibetan, Myanmar, Khmer, kana, Chinese characters and their marks.
SPACELESS = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
             (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))


@cache
def _kinds() -> np.ndarray:
    """Kind of each character up to U+3FFFF: 0 separates words, 1 is part of a word, 2 is a word."""
    kinds = np.fromiter((unicodedata.category(chr(c))[0] in "LMN" for c in range(0x40000)), np.uint8, 0x40000)
    for low, high in SPACELESS:
        kinds[low:high + 1] *= 2
    return kinds


def _characters(buffer: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Takes non-ASCII separators out of ``inside`` and returns where a character that is a word starts or has ended."""
    cut = np.zeros(len(buffer) + 1, bool)
    leads = np.flatnonzero(buffer >= 0xC0)
    if not len(leads):
        return cut
    first = buffer[leads].astype(np.int64)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for k in (1, 2, 3):
        following = buffer[np.minimum(leads + k, len(buffer) - 1)] & 0x3F
        code = np.where(k < size, code << 6 | following, code)
    kind = np.where(code < 0x40000, _kinds()[np.minimum(code, 0x3FFFF)], 0)
    end = np.minimum(leads + size, len(buffer))
    for k in range(4):
        at = leads[(kind == 0) & (k < size)] + k
        inside[at[at < len(buffer)]] = False
    cut[leads[kind == 2]] = True
    cut[end[kind == 2]] = True
    return cut


def pieces(texts: pa.Array, limit: int = PIECE_BYTES, overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cuts a text column into buffers of about ``limit`` bytes.

    Yields ``(rows, starts, buffer)``: the row index of each text or part of a text in the
    buffer and where it starts. Parts end with a space. A text longer than ``limit`` is cut
    behind a space where there is one; its parts then share at least ``overlap`` bytes.
    """
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = b"" if not text.is_valid else text.as_buffer().to_pybytes()
        at = 0
        while True:
            end = len(data)
            if end - at > limit:
                end = data.rfind(b" ", at + limit // 2 + overlap, at + limit) + 1 or at + limit
            rows.append(row)
            starts.append(size)
            parts.append(data[at:end])
            size += end - at + 1
            if size >= limit:
                yield np.array(rows), np.array(starts), np.frombuffer(b" ".join(parts) + b" ", np.uint8)
                rows, starts, parts, size = [], [], [], 0
            if end >= len(data):
                break
            at = end - overlap
            if overlap:
                at = max(data.rfind(b" ", 0, at) + 1, end - 2 * overlap)
    if rows:
        yield np.array(rows), np.array(starts), np.frombuffer(b" ".join(parts) + b" ", np.uint8)


class Words:
    """The words of one buffer: ``start`` and ``end`` byte positions and ``row`` per word.

    With ``characters``, non-ASCII punctuation separates words, and characters of scripts without spaces are words.
    """

    def __init__(self, rows: np.ndarray, starts: np.ndarray, buffer: np.ndarray, characters: bool = False):
        self.buffer = LOWER[buffer]
        inside = np.zeros(len(buffer) + 2, bool)
        inside[1:-1] = IN_WORD[buffer]
        cut = _characters(buffer, inside[1:-1]) if characters else np.zeros(len(buffer) + 1, bool)
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.row = rows[np.searchsorted(starts, self.start, side="right") - 1]
        n = len(buffer) + 1
        if len(_POWERS.get("up", ())) < n:
            size = max(n, PIECE_BYTES + (1 << 16))
            _POWERS["up"] = _powers(_MULTIPLIER, size)
            _POWERS["down"] = _powers(pow(_MULTIPLIER, -1, 1 << 64), size)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum((self.buffer.astype(np.uint64) + np.uint64(1)) * _POWERS["up"][: n - 1], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``; whole words by default."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        return mixed((self._sums[end] - self._sums[start]) * _POWERS["down"][start])

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes."""
        return self.hashes(end=np.minimum(self.start + size, self.end))

    def suffixes(self, size: int) -> np.ndarray:
        """Hash of each word's last ``size`` bytes."""
        return self.hashes(start=np.maximum(self.end - size, self.start))

"""Many texts split into words at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: ASCII white space.
SPACE_BYTES = b" \t\n\x0b\x0c\r"


@dataclass
class Words:
    """The words of several texts, one after the other."""

    words: pa.Array  # binary
    ends: np.ndarray  # text k has the words ends[k] to ends[k + 1]
    pieces: np.ndarray  # number of the stretch without a break that holds the word


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def split_texts(texts: pa.Array, spaces: bytes = SPACE_BYTES, breaks: bytes = b"") -> Words:
    """Splits non-null UTF-8 ``texts`` at the ASCII characters of ``spaces`` and
    ``breaks``.  Two words share a piece if no character of ``breaks`` and no
    end of a text lies between them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    if offsets[-1] == offsets[0]:
        return Words(pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int32))
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    offsets = offsets - offsets[0]
    inside = ~_flags(spaces + breaks)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    new_piece = _flags(breaks)[data]
    new_piece[begins] = True
    chars = data[inside]
    starts = np.append(np.flatnonzero(first[inside]), len(chars)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(starts), pa.py_buffer(chars)])
    return Words(words, np.searchsorted(at, offsets), np.cumsum(new_piece, dtype=np.int32)[at])


def by_size(texts: pa.Array, max_bytes: int = 8_000_000) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``max_bytes``, or of one longer text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset) if len(texts) else [0]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, int(offsets[at]) + max_bytes, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end

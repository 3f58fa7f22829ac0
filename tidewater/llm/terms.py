"""The terms of many texts at once.

Terms are the longest runs of ASCII letters, digits and characters beyond
ASCII, with A-Z in lower case. Texts are handled in pieces of bounded size that
end between terms, so a text of any length takes little memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidewater.llm.word_encoder import large_strings, text_offsets

PIECE_BYTES = 1 << 20

IN_TERM = np.zeros(256, bool)
IN_TERM[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
IN_TERM[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def piece_end(data: np.ndarray, at: int, end: int) -> int:
    """The first place from `at` on that is not inside a term, or end."""
    while at < end:
        gaps = np.flatnonzero(~IN_TERM[data[at : min(at + PIECE_BYTES, end)]])
        if len(gaps):
            return at + int(gaps[0])
        at += PIECE_BYTES
    return end


def term_pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """(text, terms) per piece: terms[i] stands in text number text[i], in order; null texts have none."""
    texts = large_strings(texts)
    offsets = text_offsets(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    if at == end:
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    while at < end:
        stop = piece_end(data, min(at + PIECE_BYTES, end), end)
        piece = LOWER[data[at:stop]]
        inside = IN_TERM[piece]
        is_cut = np.concatenate([[True], inside[1:] != inside[:-1], [True]])
        first, last = np.searchsorted(offsets, [at, stop])
        is_cut[offsets[first:last] - at] = True
        cuts = np.flatnonzero(is_cut)
        runs = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(piece)])
        is_term = inside[cuts[:-1]]
        yield np.searchsorted(offsets, cuts[:-1][is_term] + at, side="right") - 1, runs.filter(pa.array(is_term))
        at = stop


def crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = crc_table()
# Longer terms are few, and handled one by one.
LONG_TERM = 24


def crc32s(terms: pa.Array) -> np.ndarray:
    """The CRC-32 of each term's bytes."""
    offsets = text_offsets(terms)
    data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    value = np.full(len(terms), 0xFFFFFFFF, np.uint32)
    for k in range(min(int(lengths.max(initial=0)), LONG_TERM)):
        row = np.flatnonzero(lengths > k)
        value[row] = CRC[(value[row] ^ data[starts[row] + k]) & 255] ^ (value[row] >> 8)
    value = ~value
    for row in np.flatnonzero(lengths > LONG_TERM):
        value[row] = zlib.crc32(data[starts[row] : offsets[row + 1]])
    return value

"""Token ids of many texts at once, for tokenizers that never merge across words.

Byte-pair tokenizers split a text into words first and merge inside words only.
A batch of texts is therefore cut into words, each different word is encoded
once and remembered, and the ids are put together again with array operations.
A text with the name of a special token is encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in groups of about this many bytes to bound memory.
GROUP_BYTES = 4 << 20
# Words and ids remembered between groups; beyond it, the memory starts anew.
REMEMBERED_BYTES = 16 << 20


def tokenizer_text(path: str) -> str:
    """The tokenizer file's JSON, to send to tasks that can't see the path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def vocabulary_size(tokenizer_json: str) -> int:
    """One more than the largest id that the tokenizer can return."""
    spec = json.loads(tokenizer_json)
    ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens", []))]
    return max(ids) + 1


def large_strings(texts: pa.Array) -> pa.Array:
    """Texts with nulls as empty strings and 64-bit offsets."""
    return texts.cast(pa.large_string()).fill_null("")


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of large strings in their data buffer."""
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_groups(texts: pa.Array, size: int = GROUP_BYTES):
    """Consecutive slices of large strings with about `size` bytes each, or one longer text."""
    offsets = text_offsets(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


LETTERS = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
MARKS = byte_table(".,;:!?|%&$#*()")
SPACES = byte_table(" \n")


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which texts can be cut without changing their tokens.

    These are text starts, spaces and line feeds after a character that is
    surely no white space, and punctuation marks after a letter.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    data = data[:high]
    at = np.flatnonzero(SPACES[data[low:]]) + low
    at = at[at > low + 2]
    before, second, third = data[at - 1], data[at - 2], data[at - 3]
    # Non-ASCII white space ends in C2 xx or in E1, E2 or E3 xx xx.
    maybe_space = (before >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    marks = np.flatnonzero(MARKS[data[low + 1 :]] & LETTERS[data[low:-1]]) + low + 1
    is_start = np.zeros(high - low + 1, bool)
    is_start[at[(before > 32) & ~maybe_space] - low] = True
    is_start[marks - low] = True
    is_start[offsets - low] = True
    return np.flatnonzero(is_start) + low


class WordEncoder:
    """Encodes large Arrow strings with one tokenizer, given as its JSON."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        names = [re.escape(token["content"]) for token in json.loads(tokenizer_json).get("added_tokens", [])]
        self.special = "|".join(names)
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def places(self, words: pa.Array) -> np.ndarray:
        """Places of different words among the remembered ones; new words are encoded first."""
        if self.words.nbytes + self.starts.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        if not len(new):
            return at.to_numpy(zero_copy_only=False)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        place = at.fill_null(0).to_numpy().copy()
        place[at.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + self.starts[-1]
        ids = np.fromiter((i for own in found for i in own), np.uint32, int(ends[-1] - self.starts[-1]))
        self.words = pa.concat_arrays([self.words, new])
        self.starts, self.ids = np.concatenate([self.starts, ends]), np.concatenate([self.ids, ids])
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(starts, ids): text i has the ids[starts[i]:starts[i + 1]]."""
        starts, ids = self.encode_words(texts)
        with_names = np.flatnonzero(pc.match_substring_regex(texts, self.special)) if self.special else []
        if not len(with_names):
            return starts, ids
        own = np.split(ids, starts[1:-1])
        for i in with_names:
            own[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate([[0], np.cumsum([len(part) for part in own])]), np.concatenate(own)

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As encode, for texts without names of special tokens."""
        offsets = text_offsets(texts)
        if offsets[0] == offsets[-1]:
            return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint32)
        buffer = texts.buffers()[2]
        cuts = word_starts(np.frombuffer(buffer, np.uint8), offsets)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), buffer).dictionary_encode()
        which = self.places(words.dictionary)[words.indices.to_numpy()]
        first = self.starts[which]
        count = self.starts[which + 1] - first
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
        return ends[np.searchsorted(cuts, offsets)], ids


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that words stay known."""
    return WordEncoder(tokenizer_json)

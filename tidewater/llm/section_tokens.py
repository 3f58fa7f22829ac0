"""Token counts of parts of documents, from one encoding of the whole document.

Encoding each part alone would split words at part boundaries and count
differently from training, which sees whole documents. Here a document is
encoded once, every token's character span follows from the bytes it stands
for, and spans are joined with the parts' intervals.

A token that crosses a boundary counts for one part only, by the rule
  "first": the part with the token's first character (the default), or
  "most":  the part with most of its characters; the earlier one if equal.
So the counts of a document's parts add up to the document's count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.word_encoder import large_strings, shared_encoder, text_groups, text_offsets, vocabulary_size

RULES = ("first", "most")


def token_bytes(tokenizer_json: str) -> np.ndarray:
    """Number of text bytes behind each id of a byte-level tokenizer.

    Such vocabularies write every byte as one character, but special tokens as they are.
    """
    spec = json.loads(tokenizer_json)
    if spec.get("normalizer") or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("spans need a byte-level tokenizer that doesn't change the text")
    vocabulary = spec["model"]["vocab"]
    special = {token["id"]: len(token["content"].encode()) for token in spec.get("added_tokens", [])}
    sizes = np.zeros(vocabulary_size(tokenizer_json), np.int64)
    for i, size in ({i: len(token) for token, i in vocabulary.items()} | special).items():
        sizes[i] = size
    return sizes


def overlap_owner(edges: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """The interval [edges[i], edges[i + 1]) that each span [start, end) counts for."""
    first = np.searchsorted(edges, starts, side="right") - 1
    if rule == "first":
        return first
    owner = first.copy()
    for t in np.flatnonzero(ends > edges[first + 1]):  # few tokens cross an edge
        last = int(np.searchsorted(edges, ends[t], side="left"))
        cut = np.clip(edges[first[t] : last + 1], starts[t], ends[t])
        owner[t] = first[t] + int(np.argmax(np.diff(cut)))
    return owner


def line_edges(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which lines start, and the end. A line feed belongs to the line that it ends."""
    feeds = np.flatnonzero(data == 10) + 1
    return np.unique(np.concatenate([[0], feeds, [len(data)]]))


def tokens_by_line(docs: DataFrame, tokenizer_json: str, rule: str = "first", key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    One row per line: doc_id, section (from 0), start and end (its characters in
    the text, end exclusive, with the line feed), n_tokens. Null and empty texts
    have one empty line without tokens. Equal documents are counted each; other
    columns are ignored; no documents give an empty table.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    arrow = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("section", "start", "end", "n_tokens"))])
    sizes = token_bytes(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            texts, first = large_strings(batch.column(1)), 0
            for group in text_groups(texts):
                keys = batch.column(0).slice(first, len(group))
                first += len(group)
                yield pa.RecordBatch.from_arrays(lines_of_group(encoder, group, keys, sizes, rule), schema=arrow)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(lean(count), "doc_id long, section long, start long, end long, n_tokens long")


def lines_of_group(encoder, texts: pa.Array, keys: pa.Array, sizes: np.ndarray, rule: str) -> list[pa.Array]:
    """The columns of tokens_by_line for some texts."""
    offsets = text_offsets(texts)
    _, ids = encoder.encode(texts)
    low, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low : low + size] if size else np.zeros(0, np.uint8)
    offsets = offsets - low
    # Characters before each byte: all bytes but continuation bytes begin one.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    # No token crosses two documents, so all texts can be one axis cut at lines and text starts.
    edges = np.unique(np.concatenate([line_edges(data), offsets]))
    ends = np.cumsum(sizes[ids])
    if len(ends) and ends[-1] != size:
        raise ValueError("the tokens don't cover the text")
    starts = ends - sizes[ids]
    if rule == "most":
        tokens = overlap_owner(characters[edges], characters[starts], characters[ends], rule)
    else:
        tokens = overlap_owner(edges, starts, ends, rule)
    counts = np.bincount(tokens, minlength=max(len(edges) - 1, 0))
    # Empty texts have no interval on the axis; they get one empty line.
    first_line = np.searchsorted(edges, offsets[:-1])
    n_lines = np.searchsorted(edges, offsets[1:]) - first_line
    empty = n_lines == 0
    rows = np.where(empty, 1, n_lines)
    doc = np.repeat(np.arange(len(texts)), rows)
    section = np.arange(len(doc)) - np.repeat(np.cumsum(rows) - rows, rows)
    if size:
        line = np.minimum(first_line[doc] + section, len(edges) - 2)
        start = np.where(empty[doc], 0, characters[edges[line]] - characters[offsets[doc]])
        end = np.where(empty[doc], 0, characters[edges[line + 1]] - characters[offsets[doc]])
        n_tokens = np.where(empty[doc], 0, counts[line])
    else:
        start = end = n_tokens = np.zeros(len(doc), np.int64)
    return [keys.take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in (section, start, end, n_tokens))]

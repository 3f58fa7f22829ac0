"""Packed ids, line counts and packed sequences against direct tokenization."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.packed_ids import ids_between, pack, packed_id_digests, read_packed_ids, unpack, write_packed_ids
from tidewater.llm.section_tokens import overlap_owner, tokens_by_line
from tidewater.llm.sequence_packing import pack_documents, packing_plan
from tidewater.llm.word_encoder import tokenizer_text

TEXTS = [
    None, "", " ", "\n\n", "One line.\nAnother, with don't and 12.5 km!\n", "añ o　x  y \t z\n", "<|endoftext|> as text",
    "İstanbul ΣΑΣ é \U0001f600\U0001f600 end", "word " * 3000, "x" * 5000, "One line.\nAnother, with don't and 12.5 km!\n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def direct(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 25])
def test_packing_is_reversible(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    packed = pack(ids, bits)
    assert len(packed) == -(-1003 // 8) * bits
    assert (unpack(packed, bits, 1003) == ids).all()


def test_packed_ids_are_those_of_the_tokenizer(spark, docs, scratch):
    write_packed_ids(docs, f"{scratch}/ids", tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), end_id=1)
    segments = read_packed_ids(spark, f"{scratch}/ids")
    found = {r["doc_id"]: r for r in packed_id_digests(segments).collect()}
    start = 0
    for i, ids in enumerate(direct("word_bpe_49k.json")):
        own = np.array([*ids, 1], "<u4")
        assert tuple(found[i * 3]) == (i * 3, start, len(own), zlib.crc32(own))
        start += len(own)
    # Random access: the middle of a segment, without what lies before.
    segment = max(segments.collect(), key=lambda r: sum(r["counts"])).asDict()
    whole = ids_between(segment, 0, sum(segment["counts"]))
    assert (ids_between(segment, 4090, 4200) == whole[4090:4200]).all()


def test_no_documents(spark, docs, scratch):
    tokenizer = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    none = docs.where("false")
    write_packed_ids(none, f"{scratch}/none", tokenizer, end_id=1)
    assert packed_id_digests(read_packed_ids(spark, f"{scratch}/none")).count() == 0
    assert tokens_by_line(none, tokenizer).count() == 0
    assert pack_documents(none, tokenizer, end_id=2).count() == 0


def test_lines_add_up_to_the_document(docs):
    tokenizer = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for rule in ("first", "most"):
        rows = tokens_by_line(docs, tokenizer, rule).orderBy("doc_id", "section").collect()
        for i, ids in enumerate(direct("byte_bpe_50k.json")):
            own = [r for r in rows if r["doc_id"] == i * 3]
            lines = (TEXTS[i] or "").splitlines(keepends=True) if i != 5 else [TEXTS[i]]
            assert sum(r["n_tokens"] for r in own) == len(ids)
            assert [(TEXTS[i] or "")[r["start"] : r["end"]] for r in own] == (lines or [""])


def test_tokens_over_an_edge():
    edges, starts, ends = np.array([0, 4, 10]), np.array([0, 3, 8]), np.array([3, 8, 10])
    assert overlap_owner(edges, starts, ends, "first").tolist() == [0, 0, 1]
    assert overlap_owner(edges, starts, ends, "most").tolist() == [0, 1, 1]


def test_sequences_hold_every_piece_once(docs):
    tokenizer = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(docs, tokenizer, end_id=2, capacity=64).orderBy("doc_id", "piece").collect()
    for i, ids in enumerate(direct("byte_bpe_50k.json")):
        own = [r for r in packed if r["doc_id"] == i * 3]
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [*ids, 2]
        assert all(r["length"] == 64 for r in own[1:])
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for (sequence, offset, length), (following, next_offset, _) in zip(places, places[1:], strict=False):
        assert next_offset == (offset + length if following == sequence else 0)
        assert offset + length <= 64
    total = sum(r["length"] for r in packed)
    assert len({r["sequence_id"] for r in packed}) <= -(-total // 64) + 1


@pytest.mark.parametrize(("counts", "fewest"), [({6: 2, 5: 2, 4: 2, 3: 4, 2: 1}, 5), ({7: 5}, 5), ({5: 4, 3: 2, 2: 2}, 3), ({}, 0)])
def test_plan_needs_the_fewest_sequences(counts, fewest):
    plan = packing_plan(counts, 10)
    used = {}
    for filling, times in plan:
        assert sum(filling) <= 10
        for n in filling:
            used[n] = used.get(n, 0) + times
    assert used == counts
    assert sum(times for _, times in plan) == fewest


def test_packing_plan_takes_choices_back():
    plan = packing_plan(dict.fromkeys([48, 44, 43, 40, 30, 24, 21, 20, 18], 1), 100)
    assert sum(times for _, times in plan) == 3
    assert sorted(n for filling, times in plan for n in filling * times) == [18, 20, 21, 24, 30, 40, 43, 44, 48]


def test_many_tiny_pieces_are_packed():
    plan = packing_plan({1: 9000, 4000: 3}, 4096)
    assert sum(times for _, times in plan) == 6

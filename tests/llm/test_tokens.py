"""Packing, BPE and token counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import merges, packing, queries, token_counts
from basketry.llm.tokenizer_files import BYTE_BPE, WORD_BPE, read_tokenizer, tokenizer_path
from basketry.sources.tables import read_table

TEXTS = [
    None, "", " ", "\n", "a", "a  b", " a\n\n b ", "x\t \ty", "don't we'll 'RE", "aaaaaaa aaaa",
    "<|endoftext|>don't<|endoftext|> <|x", "é\u00a0b\u3000c\x1cd\x85", "ΑΣ ΟΔΟΣ İstanbul ½² 一二三",
    "日本語 🎉🎉 e\u0301", "x" * 3000 + " y", "==== --- {}\r\n\t\tif x:", "word, " * 3000,
]  # made up for the test


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, t, "extra") for i, t in enumerate([*TEXTS, TEXTS[8], TEXTS[8]])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def _library(name):
    return Tokenizer.from_file(tokenizer_path(name))


def test_pieces_hold_every_id_once_and_sequences_are_gapless(spark, table):
    size = 256
    rows = packing.pack_documents(table, tokenizer_path(BYTE_BPE), capacity=size).collect()
    library = _library(BYTE_BPE)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for r in table.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(documents.pop(r.doc_id))
        assert [s for s, _ in pieces] == list(np.cumsum([0, *(len(b) // 4 for _, b in pieces)])[:-1])
        assert list(np.frombuffer(b"".join(b for _, b in pieces), dtype="<u4")) == ids
    assert not documents
    lengths = []
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    assert max(lengths) == size and sum(n < size for n in lengths) <= 3  # one for each task


def test_level_choice_is_the_one_of_least_squares():
    rng = np.random.default_rng(1)
    packer = packing.SumOfSquaresPacker(12)
    for _ in range(300):
        packer.counts[1:12] = rng.integers(0, 4, 11)
        size = int(rng.integers(1, 12))

        def squares(level):
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + size] += 1
            return int((after[1:12] ** 2).sum())

        levels = [h for h in range(13 - size) if not h or packer.counts[h]]
        assert packer.best_level(size) == min(levels, key=lambda h: (squares(h), -h))


def test_encoding_and_decoding_match_the_library(spark, table):
    path = tokenizer_path(WORD_BPE)
    encoded = table.drop("ids").withColumn("found", merges.encode_text(spark, F.col("text"), path))
    decoded = encoded.withColumn("decoded", merges.decode_ids(spark, F.col("found"), path))
    library = _library(WORD_BPE)
    for r in decoded.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.found == ids, r.text
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_match_the_library(spark, table):
    path = tokenizer_path(BYTE_BPE)
    library = _library(BYTE_BPE)
    for r in table.select("text", token_counts.count_tokens(spark, F.col("text"), path).alias("n")).collect():
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_every_prefix_counts_as_if_encoded_alone():
    counter = token_counts.prefix_counter(read_tokenizer(tokenizer_path(BYTE_BPE)))
    library = _library(BYTE_BPE)
    for text in TEXTS[2:-1]:
        if "<|endoftext|>" in text:
            continue
        text = text[:200]
        counts = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == counts, text
        fits = max(n for n, c in enumerate(counts) if c <= 3)
        assert counter.fitting_characters(text, 3) == fits


def test_empty_table(spark, table):
    none = table.limit(0)
    assert packing.pack_documents(none, tokenizer_path(BYTE_BPE)).count() == 0
    assert none.select(merges.encode_text(spark, F.col("text"), tokenizer_path(WORD_BPE))).count() == 0
    assert os.path.basename(tokenizer_path(BYTE_BPE, "folder")) == BYTE_BPE


def test_digests_of_ids_and_decoded_texts(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").collect()}
    library = _library(WORD_BPE)
    rows = queries.encode_and_decode(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_workers_keep_few_encoded_units():
    encoder = packing.ByteEncoder(read_tokenizer(tokenizer_path(BYTE_BPE)))
    assert encoder.units.limit <= 300_000

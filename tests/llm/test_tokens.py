"""Token ids, counts, packing and token files against the tokenizer library."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from galleria.llm import tokens
from galleria.llm.packing import pack_documents, piece_lengths, write_buckets
from galleria.llm.seekable import Archive, ArchiveWriter, read_archives
from galleria.llm.token_counts import count_at, longest_prefix, prefix_token_counts
from galleria.llm.token_files import read_document, read_token_files, write_token_files
from galleria.llm.tokens import id_encoder, kept_for_next_task, step_encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
LETTERS = str.maketrans("0123456789", "ghijklmnop")
ODD = ["", " ", "a  b", " a", "a ", "x\n y", "a.\n\nB", "it's, don't", "x <|endoftext|>.,<|endoftext|> a", "é́ b̈,c\t\td 　e", "ΣΑΣ. ΣΑΣ", "a\x1c b\x85c", "word² x²,y", "\n\n\nb  \n c"]


def encoded(file, text):
    return Tokenizer.from_file(tokenizer_file(file)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts: nulls, odd white space, a long one, a repeated row, and columns named like results.
    texts = [None, *ODD, "The quick brown fox, and the lazy dog. " * 300, "same", "same"]
    ids = [None, *range(len(texts) - 2), len(texts) - 3]
    return spark.createDataFrame([(i, t, 7, "x") for i, t in zip(ids, texts)], "doc_id long, text string, length int, ids string")


@pytest.mark.parametrize("file", FILES)
def test_parts_encode_like_whole_texts(file):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("ab,. \n\t'é́<|>1²　\x1cΣ") for _ in range(draw.randint(1, 40))) for _ in range(2000)]
    with open(tokenizer_file(file), encoding="utf-8") as content:
        config = content.read()
    whole = Tokenizer.from_str(config)
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(id_encoder(config)(text), "<u4").tolist() == ids
        assert np.frombuffer(step_encoder(config)(text), "<i2").sum() == len(ids)
    for text in texts[:300]:
        counts = np.cumsum(np.frombuffer(step_encoder(config)(text), "<i2")).tolist()
        assert counts == [len(whole.encode(text[: k + 1], add_special_tokens=False).ids) for k in range(len(text))]


@pytest.mark.parametrize("file", FILES)
def test_prefixes_of_long_words_equal_the_library(file):
    draw = random.Random(2)
    with open(tokenizer_file(file), encoding="utf-8") as content:
        config = content.read()
    whole = Tokenizer.from_str(config)
    # Letters with and without composing marks, several scripts, encoded data, signs and white space.
    kinds = ["theandingtion", "\u4e2d\u6587\u5b57\u7b26\u6e2c\u8a66", "\u00e9\u00e0\u00fc\u00f1a\u00dfe", "\uac00\u1102\u1161\u11a8", "o\u0308e\u0301a", "aB9/+xYz01", "!?-_=*#'", " \t", "don't we'll", ["<|endoftext|>", "a", "<|end"]]
    for _ in range(100):
        text = "".join(draw.choice(kind) for kind in draw.choices(kinds, k=3) for _ in range(draw.choice([1, 10, 70])))
        counts = np.cumsum(np.frombuffer(step_encoder(config)(text), "<i2")).tolist()
        assert counts == [len(whole.encode(text[: k + 1], add_special_tokens=False).ids) for k in range(len(text))]
    for kind in (*kinds[:2], " \t"):
        text = "".join(draw.choice(kind) for _ in range(100_000))
        assert np.frombuffer(step_encoder(config)(text), "<i2").sum(dtype=np.int64) == len(whole.encode(text, add_special_tokens=False).ids)


def test_workers_forget_words_unless_a_task_follows(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_SECONDS", 0.5)
    with open(tokenizer_file(FILES[0]), encoding="utf-8") as content:
        config = content.read()
    first = id_encoder(config)
    assert list(kept_for_next_task(iter([1, 2]))) == [1, 2]
    assert id_encoder(config) is first
    time.sleep(1)
    assert id_encoder(config) is first
    list(kept_for_next_task(iter([])))
    time.sleep(1.5)
    assert not tokens._encoders


def test_remembered_words_take_bounded_memory():
    draw = random.Random(3)
    measure = tokens.TextMeasure(str.encode)
    tracemalloc.start()
    for _ in range(100):
        # Made-up words of 1000 letters, 200 MB in all, and one that every text has.
        text = " ".join(["Words", "often", *(f"{draw.getrandbits(4000):x}".translate(LETTERS) for _ in range(2000))])
        assert measure(text) == text.encode()
    assert tracemalloc.get_traced_memory()[1] < 180 << 20
    tracemalloc.stop()
    assert "often" in measure.words


def test_open_archives_hold_compressed_frames():
    tracemalloc.start()
    made = ArchiveWriter()
    for _ in range(50):
        made.add(bytes(1 << 20))
    assert tracemalloc.get_traced_memory()[1] < 10 << 20
    tracemalloc.stop()
    assert Archive(made.close(b"")).frame(49) == bytes(1 << 20)


def test_piece_lengths_are_the_binary_form():
    assert piece_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert all(sum(piece_lengths(n, 8)) == n for n in range(100))


def test_packing_covers_every_token_once(spark, documents, scratch):
    pieces = pack_documents(documents, tokenizer_file(FILES[0]), max_length=64)
    found = sorted(pieces.where("doc_id is not null").collect(), key=lambda r: (r.doc_id, r.sequence_id))
    texts = {r.doc_id: r.text for r in documents.collect()}
    for doc_id, text in texts.items():
        if doc_id is not None and text != "same":
            own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
            assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*encoded(FILES[0], text), 1]
            assert [r.length for r in own] == piece_lengths(own[0].doc_tokens, 64)
    assert len({r.sequence_id for r in found}) == len(found)
    write_buckets(pieces, f"{scratch}/buckets")
    assert all(name.startswith(("length=", "_", ".")) for name in os.listdir(f"{scratch}/buckets"))
    with pytest.raises(ValueError):
        pack_documents(documents, tokenizer_file(FILES[0]), max_length=100)


def test_prefix_counts_answer_budgets(spark, documents):
    counts = prefix_token_counts(documents.where("doc_id is not null"), tokenizer_file(FILES[1]))
    rows = counts.withColumn("cut", longest_prefix("steps", 20)).withColumn("at_cut", count_at("steps", F.col("cut"))).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in rows:
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encoded(FILES[1], text)))
        assert row.at_cut == len(encoded(FILES[1], text[: row.cut])) <= 20
        assert row.cut == len(text) or len(encoded(FILES[1], text[: row.cut + 1])) > 20


@pytest.mark.parametrize("file_bytes", [1 << 20, 100])
def test_token_files_round_trip_in_order(spark, documents, scratch, file_bytes):
    write_token_files(documents, f"{scratch}/tokens", tokenizer_file(FILES[1]), file_bytes=file_bytes)
    rows = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in documents.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all(zlib.crc32(r.ids) == zlib.crc32(np.array([*encoded(FILES[1], texts[r.doc_id]), 1], "<u4").tobytes()) for r in rows)
    single = [read_document(bytes(r.content), 3) for r in read_archives(spark, f"{scratch}/tokens").collect()]
    assert [x.tolist() for x in single if x is not None] == [[*encoded(FILES[1], texts[3]), 1]]


def test_empty_table_gives_no_rows(spark, documents, scratch):
    none = documents.limit(0)
    write_token_files(none, f"{scratch}/none", tokenizer_file(FILES[1]))
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert pack_documents(none, tokenizer_file(FILES[0])).count() == prefix_token_counts(none, tokenizer_file(FILES[1])).count() == 0

"""Ids and texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from forumlake.llm import piece_codec

PARTS = [" ", "  ", "   ", "▁", "▁▁", "a", "the", " The", "\n", "\t", "\0", "é", "語", "🙂", "<s>", "</s>", "<0x0A>", "⁇", "22"]


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_ids_and_text_equal_the_library(spark, odd_texts, model_path, library):
    rows = [(k, text, "x") for k, text in enumerate(odd_texts)] + [(None, "no id", "x"), (0, "twice the same id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    got = piece_codec.round_trip(df, model_path).collect()
    want = []
    for k, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((k, np.array(ids, "<u4").tobytes(), library.decode(ids)))
    order = lambda row: (row[0] is None, row[0], row[2])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert piece_codec.round_trip(df.limit(0), model_path).collect() == []


def test_sections_and_a_full_table_change_nothing(monkeypatch, model_path, library):
    monkeypatch.setattr(piece_codec, "SECTION_CHARACTERS", 9)
    monkeypatch.setattr(piece_codec, "TABLE_CHARACTERS", 2_000)
    with open(model_path, "rb") as source:
        codec = piece_codec.PieceCodec(source.read())
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(40)))
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text
        # ids in an order that no text has: bytes of broken characters, begin and end within a text
        ids = [rng.choice([rng.randrange(260), rng.randrange(32_000)]) for _ in range(12)]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids
    assert codec.decode(None) is None and codec.decode(b"") == ""


def test_every_document(spark, library):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.doc_id: r for r in piece_codec.document_pieces(spark, folder).collect()}
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(texts)
    for doc_id, text in texts:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()

"""Packed sequences: every id once and in place, windows full, neighbours alike."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from forumlake.llm import packing


def test_every_id_lies_in_one_piece(spark, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = [(k, text, 3) for k, text in enumerate(odd_texts)] + [(None, "no id", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2)
    pieces = packing.pack(df, path, window=64).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids) and len(piece.token_ids) == 4 * piece.length
    assert len(by_document) == len(rows)
    for k, text, _ in rows:
        own = sorted(by_document[k], key=lambda piece: piece.start)
        want = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(piece.token_ids for piece in own), "<u4").tolist() == want
        assert [piece.start for piece in own] == np.cumsum([0, *(piece.length for piece in own)])[:-1].tolist()
        assert {piece.doc_tokens for piece in own} == {len(want)}
    sizes = []
    for own in by_sequence.values():
        own.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in own] == np.cumsum([0, *(piece.length for piece in own)])[:-1].tolist()
        sizes.append(sum(piece.length for piece in own))
    assert max(sizes) == 64 and sum(size < 64 for size in sizes) <= 2  # the last of each shard
    assert packing.pack(df.limit(0), path).collect() == []


def test_a_window_takes_the_most_similar_documents():
    rng = np.random.default_rng(0)
    topics = [rng.integers(100 * t, 100 * t + 60, (8, 50)) for t in range(6)]
    documents = [topics[k % 6][k // 6].astype(np.uint32) for k in range(48)]
    sequences = list(packing.pack_shard(documents, window=400))
    assert [len({k % 6 for k, _, _ in sequence}) for sequence in sequences] == [1] * 6


def test_neighbours_rank_by_all_terms():
    rng = np.random.default_rng(1)
    documents = [(rng.zipf(1.3, 400) % 900).astype(np.uint32) for _ in range(120)]
    spread = np.bincount(np.concatenate([np.unique(ids) for ids in documents]), minlength=900)
    mean = np.mean([len(ids) for ids in documents])

    def plain_score(seed, other):
        score = 0
        for term in np.intersect1d(seed, other):
            times, rarity = np.sum(other == term), np.log(1 + (120 - spread[term] + 0.5) / (spread[term] + 0.5))
            score += rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(other) / mean))
        return score

    index, unused = packing.LexicalIndex(documents, packing.Collection.of(documents)), np.ones(120, dtype=bool)
    for seed in documents[:10]:
        want = np.argsort([-plain_score(seed, other) for other in documents], kind="stable")
        assert index.neighbours(seed, unused).tolist() == want.tolist()


def test_similar_documents_meet_from_the_whole_corpus(spark, tokenizer_dir):
    """Texts of one made-up topic lie far apart, with fewer in any partition than fill a window."""
    rng = np.random.default_rng(2)
    vocabulary = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json").get_vocab()
    words = sorted(token[:-4] for token in vocabulary if re.fullmatch("[a-z]{5,9}</w>", token))
    topics = rng.permutation(words)[:200].reshape(10, 20)
    rows = [(k, " ".join(rng.choice(topics[k % 10], 30))) for k in range(400)]
    df = spark.createDataFrame([rows[k] for k in rng.permutation(400)], "doc_id long, text string").repartition(16)
    pieces = packing.pack(df, f"{tokenizer_dir}/word_bpe_49k.json", window=512, shard_documents=100).collect()
    found = defaultdict(list)
    for piece in pieces:
        found[piece.sequence_id].append(piece.doc_id % 10)
    alike = sum(max(own.count(t) for t in own) for own in found.values())
    assert alike > 0.8 * len(pieces)


def test_used_documents_leave_the_index_and_the_order_stays():
    rng = np.random.default_rng(2)
    documents = [(rng.zipf(1.3, 200) % 700).astype(np.uint32) for _ in range(150)]
    documents += documents[:50]  # equal scores
    collection = packing.Collection.of(documents)
    index, unused = packing.LexicalIndex(documents, collection), np.ones(200, dtype=bool)
    for seed in range(0, 150, 10):
        unused[rng.choice(200, 15)] = False
        fresh = packing.LexicalIndex(documents, collection).neighbours(documents[seed], unused).tolist()
        assert index.neighbours(documents[seed], unused).tolist() == fresh
        nearest = index.neighbours(documents[seed], unused, 9).tolist()
        assert nearest == fresh[: len(nearest)] and len(nearest) >= min(9, len(fresh))
    assert index.count < 120 and index.rows.shape[1] == index.count

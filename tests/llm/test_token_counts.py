"""Token counts and ids against the tokenizers library itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlake.llm.pretokens import pretokens
from forumlake.llm.token_counts import count_tokens
from forumlake.llm.vocabulary import Vocabulary, WordCache


def test_counts_equal_the_library(spark, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = [(k, text, 9) for k, text in enumerate(odd_texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int").repartition(3)
    got = {r.doc_id: r for r in count_tokens(df, path, limit=50, sample_documents=200, frequent_pieces=40).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        size = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[k].n_tokens, got[k].n_bytes) == (size, len((text or "").encode())), text
        assert got[k].over_limit == (size > 50)
    assert count_tokens(df.where(F.lit(False)), path).collect() == []


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_also_when_the_cache_is_full(odd_texts, tokenizer_dir, file):
    path = f"{tokenizer_dir}/{file}"
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as source:
        cache = WordCache(Vocabulary(source.read()), limit=100)
    for texts in (odd_texts[:700], odd_texts[700:]):
        ids, counts = cache.encode_texts(texts)
        at = 0
        for text, count in zip(texts, counts):
            assert ids[at : at + count].tolist() == library.encode(text or "", add_special_tokens=False).ids, text
            at += count


def test_long_words_of_one_hash_keep_their_own_ids(tokenizer_dir):
    """Two made-up words whose letters alternate so regularly that sums of powers cannot tell them apart."""
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    words = ["".join("ab"[(k.bit_count() + flip) % 2] for k in range(1024)) for flip in (0, 1)]
    with open(path, encoding="utf-8") as source:
        cache = WordCache(Vocabulary(source.read()))
    for word in words:
        assert cache.encode_texts([word])[0].tolist() == library.encode(word).ids


def test_long_texts_are_cut_between_pieces():
    text = "it's  a test, isn't it? \n\n Yes it is 12 34 " * 50
    whole = [piece for chunk in pretokens([text], (), False) for piece in chunk.strings(slice(None))]
    cut = [piece for chunk in pretokens([text], (), False, limit=40) for piece in chunk.strings(slice(None))]
    assert cut == whole and "".join(whole) == text

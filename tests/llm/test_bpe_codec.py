"""The encoder and decoder against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from forumlake.llm import bpe_codec


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_text_equal_the_library(spark, odd_texts, tokenizer_dir, file):
    path = f"{tokenizer_dir}/{file}"
    library = Tokenizer.from_file(path)
    rows = [(k, text, "x") for k, text in enumerate(odd_texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    got = {r.doc_id: r for r in bpe_codec.round_trip(df, path).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k].token_ids, "<u4").tolist() == want, text
        assert got[k].decoded_text == library.decode(want, skip_special_tokens=False), text
    assert bpe_codec.round_trip(df.limit(0), path).collect() == []


def test_words_of_random_letters_need_backtracking(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as source:
        encoder = bpe_codec.BacktrackingEncoder(bpe_codec.Vocabulary(source.read()))
    rng = np.random.default_rng(3)
    for size in rng.integers(1, 60, 3000):
        word = "".join(rng.choice(list("aeiontrshldcé"), size))
        assert encoder.encode_word(word) == library.encode(word).ids, word

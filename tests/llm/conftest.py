"""Rows and vocabularies shared by the tests of the training-data jobs."""

from __future__ import annotations

import os
import random

import pytest

PIECES = ["'", " ", "  ", "s", "re", "ll", "\n", "\t", "1", "23", "é", "É", "!", "?!", "a", "b", "The", "thing", "\xa0"]
PIECES += ["<|endoftext|>", "<|startoftext|>", "٣", "ß", "ẞ", "́", "İ", "語", "🙂", "\x1c", "\x00"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up to meet every rule of the tokenizers: spaces, contractions, special tokens, long words."""
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]
    return [None, "", " ", "it's o''s 's 'select 're  're'll", "a" * 5000, "ab" * 3000 + " " + "!" * 400, *texts, *texts[:9]]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]

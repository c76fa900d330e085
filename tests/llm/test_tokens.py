"""Byte-pair encoding against the tokenizers library, and as an exact round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from made import documents, odd_texts
from panelkit.llm.bpe import BytePairs, encoded
from panelkit.llm.queries import VOCABULARY
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def texts() -> list[str]:
    pick = random.Random(8)
    letters = " \t\n\r\x0b\x0c\x1c\x1f\x85  ​　'stvemrdl aaaaAAB019½Ⅷ_-–<|>éñß漢字かな́\U0001f600\U0001f468‍!?.,"
    return ["".join(pick.choice(letters) for _ in range(pick.randrange(80))) for _ in range(1500)] + [
        "a" * n for n in range(40)] + ["<|endoftext|>", "x<|endoftext|><|endoftext|> y", "<|endoftext|", "I'll they've  DON'T   "]


def test_tokens_equal_the_library(path):
    want = Tokenizer.from_file(path)
    want.no_truncation()
    want.no_padding()
    coder = BytePairs(path)
    ids, count = coder.encode(texts())
    for text, got in zip(texts(), np.split(ids, np.cumsum(count)[:-1])):
        ours = want.encode(text, add_special_tokens=False).ids
        assert got.tolist() == ours, repr(text)
        assert coder.decode(got.tolist()) == text == want.decode(ours, skip_special_tokens=False)


def test_corpus_round_trip(spark, path):
    rows = documents(spark, odd_texts(), repeat=True)
    got = encoded(rows, path).orderBy("doc_id").collect()
    assert [r["decoded"] for r in got] == [t or "" for t in [*odd_texts(), odd_texts()[-1]]]
    coder = BytePairs(path)
    assert all(coder.decode(np.frombuffer(r["tokens"], "<u4").tolist()) == r["decoded"] for r in got)
    assert encoded(rows.limit(0), path).count() == 0

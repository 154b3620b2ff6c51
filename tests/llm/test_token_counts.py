"""Token counts against the encodings of the tokenizer library itself."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from sievekit.llm import token_counts
from sievekit.llm.token_counts import TokenCounter, with_token_counts

SIGNS = ["a", "b", "s", "t", "r", "e", "v", "l", "'", " ", " ", "\n", "1", "?", "é", "日", "the", "ing", "\u3000", "\x85", "\x1c", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def sizes(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return lambda texts: [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    made = ["", " ", "'", "I'll 're 've'd ''s 'r e", "  a  b\n\n c\t\td", " " * 70, "x" * 3_000, "5's !'s", "𐍈 𐍈é", "\n \n x"]
    return made + ["".join(draw.choice(SIGNS) for _ in range(draw.randint(1, 60))) for _ in range(4_000)]


def test_counts_equal_the_library(spark, tokenizer, sizes, texts):
    # Repeated rows, a null, and a column with the result's name.
    rows = [(i, text, "mine") for i, text in enumerate([*texts, texts[-1], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    got = {r.doc_id: r.n_tokens for r in with_token_counts(docs, tokenizer).collect()}
    assert [got[i] for i in range(len(rows))] == [*sizes([*texts, texts[-1]]), 0]
    assert with_token_counts(docs.limit(0), tokenizer).count() == 0


def test_long_texts_in_parts_and_few_states(monkeypatch, tokenizer, sizes, texts):
    monkeypatch.setattr(token_counts, "PART_CHARS", 50)
    monkeypatch.setattr(token_counts, "MAX_STATES", 30)
    with open(tokenizer, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    long_texts = ["".join(texts[:300]), "word" * 200 + " end", *texts[-200:]]
    assert counter.count(long_texts).tolist() == sizes(long_texts)


def test_other_tokenizers_are_refused(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    with pytest.raises(ValueError):
        TokenCounter(json.dumps(spec | {"normalizer": {"type": "Lowercase"}}))

import os
import random

import numpy as np
import pytest

from riskloom.llm.token_counts import PrefixCounter, count_tokens, longest_fit, token_counts_job, tokens_before
from riskloom.llm.tokenizer_files import load_tokenizer, tokenizer_path
from tests.llm.rows import documents, no_documents

PATH = tokenizer_path("byte_bpe_50k.json")
PARTS = ["the", "re", " ", " ", "  ", "\n", "don't", "'ve", "'re", "'", "''", "!", "é", "日本", "1", "234", "\t", "\xa0", "\x1c",
         "<|endoftext|>", "<|end", "|>", "Hello", "²", "…", "😀", "I'll", "v", "l", "\r\n", "　", "---", "==="]


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


def _library(definition, text):
    return len(load_tokenizer(definition).encode(text, add_special_tokens=False).ids)


def test_every_prefix_has_the_librarys_count(definition):
    counter, draw = PrefixCounter(definition), random.Random(5)
    for _ in range(1500):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 9)))
        counts = np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=int).tolist()
        assert counts == [_library(definition, text[: n + 1]) for n in range(len(text))], text


def test_longest_fit_and_cut_text(definition):
    text = "Many different words, some unbelievably long; cut them anywhere."
    steps = PrefixCounter(definition).steps(text)
    for budget in range(12):
        fits = [n for n in range(len(text) + 1) if _library(definition, text[:n]) <= budget]
        assert longest_fit(steps, budget) == max(fits)
    assert tokens_before(steps, 9) == _library(definition, text[:9])


def test_documents(spark, definition):
    docs = documents(spark)
    got = {r["doc_id"]: r for r in count_tokens(docs, PATH, limit=100).collect()}
    for r in docs.collect():
        text = r["text"] or ""
        n = _library(definition, text)
        assert (got[r["doc_id"]]["n_tokens"], got[r["doc_id"]]["n_bytes"]) == (n, len(text.encode()))
        assert got[r["doc_id"]]["over_limit"] == (n > 100)
    assert count_tokens(docs, PATH).count() == docs.count()
    assert count_tokens(no_documents(spark), PATH, keep_steps=True).collect() == []


def test_the_job_answers_for_any_window(spark, data_root):
    row = token_counts_job(spark, os.path.join(data_root, "sf0.001")).where("n_tokens > 100").first()
    assert tokens_before(row["steps"], len(row["steps"])) == row["n_tokens"]
    assert tokens_before(row["steps"], longest_fit(row["steps"], 50)) <= 50 < tokens_before(row["steps"], longest_fit(row["steps"], 50) + 1)

import hashlib
import random

from pyspark.sql import functions as F

from riskloom.llm.periodic_runs import WORD, collapse, collapse_runs, find_runs, run_digests
from tests.llm.rows import documents, no_documents


def all_runs(words):
    """Every run, by comparing the words at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            shorter = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not shorter:
                found.append((start, len(stretch), period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(draw):
    """Random words in which some passages are said over and over."""
    words, kinds = [], draw.choice((1, 2, 3, 9))
    while len(words) < draw.randint(0, 70):
        passage = [str(draw.randrange(kinds)) for _ in range(draw.randint(1, 9))]
        words += (passage * draw.choice((1, 1, 3, 5, 8)))[: draw.randint(1, 60)]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(7)
    for _ in range(4000):
        words = looping_words(draw)
        runs = all_runs(words)
        assert find_runs(words) == runs
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert collapse(words, find_runs(words)) == [w for k, w in enumerate(words) if k not in repeats]


def test_long_texts_of_any_kind():
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    passage = [str(k * k % 7919) for k in range(7000)]
    assert find_runs(passage * 5) == [(0, 35_000, 7000)]
    nested = (["a"] * 6 + ["b"]) * 5000
    assert len(find_runs(nested)) == 5001


def test_digests(spark):
    texts = [None, "", "no no no no no no", "x a b a b a b a b\ta  b c", "one two three " * 4 + "end end end end end end end", "few words"]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert run_digests(docs).count() == docs.count()
    for doc_id, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = all_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        r = rows[doc_id]
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (best[1] * 1000 // best[2] if runs else None)
        assert r["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(" ".join(collapse(words, runs)).encode()).hexdigest()
    assert run_digests(no_documents(spark)).count() == 0


def test_only_texts_with_runs_change(spark):
    docs = documents(spark)
    after = collapse_runs(docs)
    assert after.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in after.collect()}
    assert texts[13] == "a"
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(texts[k] == before[k] for k in (0, 1, 2, 5, 6, 8, 9, 10))
    assert after.where(F.length("text") > 1000).count() == 0  # both long texts say the same words over and over

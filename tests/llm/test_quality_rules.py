import re
from collections import Counter

from riskloom.llm.quality_rules import BAD, GOOD, default_votes, estimate_trust, judge, text_statistics
from tests.llm.rows import TEXTS, documents, no_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {j for k, w in enumerate(windows) if seen[w] > 1 for j in range(k, k + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_counts(spark):
    texts = [*TEXTS, "x y z x y z", "a b c d a b c e a b c", "one\ntwo\none\n\n\none", "p q r s t " * 7 + "p q"]
    got = text_statistics(documents(spark, texts)).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _counts(texts[r["doc_id"]])


def test_judgement(spark):
    prose = [" ".join(f"{w}{chr(97 + k % 26)}" for w in ("some", "plain", "words", "stand", "here", "and", "read") * 20) + f" {k}"
             for k in range(60)]
    prose = [" ".join(w + str(n) for n, w in enumerate(t.split())) for t in prose]
    junk = ["### $$$ " * 40 + str(k) for k in range(6)] + ["LOUD WORDS SHOUTING " * 30 + str(k) for k in range(6)]
    judged = judge(text_statistics(documents(spark, prose + junk)).cache())
    kept = {r["doc_id"] for r in judged.where("p_good >= 0.5").collect()}
    assert kept == set(range(60))
    assert judge(text_statistics(no_documents(spark))).collect() == []


def test_trust_follows_agreement():
    counts = {(GOOD, GOOD, GOOD): 900, (BAD, BAD, GOOD): 60, (BAD, BAD, BAD): 40}
    share, trust = estimate_trust(counts)
    assert 0.85 < share < 0.95
    assert trust[0][BAD][1] > 0.9 > trust[2][BAD][1]


def test_a_rule_that_misfires_on_a_clean_source_loses_its_say(spark):
    # (texts, symbols, repeated words, characters) of 100 words: plain ones, a third without spaces between words, and junk.
    kinds = [(5700, 0, 0, 500), (3300, 0, 0, 3000), (400, 100, 0, 500), (350, 100, 60, 500), (30, 500, 60, 3000)]
    rows = [(k, 100, chars, symbols, 0, 100, 5, 0, repeats) for k, (n, symbols, repeats, chars) in enumerate(kinds) for _ in range(n)]
    statistics = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_upper long, "
                                             "n_plain_words long, n_lines long, n_dup_lines long, n_repeat_words long")
    assert default_votes().keys() >= {"word_length", "symbols", "repeats"}
    kept = {r["doc_id"]: r["p_good"] >= 0.5 for r in judge(statistics).select("doc_id", "p_good").distinct().collect()}
    assert kept == {0: True, 1: True, 2: False, 3: False, 4: False}

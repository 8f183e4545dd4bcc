import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates, simhash
from tests.llm.rows import TEXTS, documents, no_documents


def _plain_fingerprint(text, shingle=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[k: k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def _groups(prints: dict, distance: int) -> dict:
    """Smallest reachable id, by comparing all pairs."""
    group = {k: k for k in prints}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in itertools.combinations(sorted(prints), 2):
        if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= distance:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {k: root(k) for k in prints}


def test_fingerprints_of_odd_texts():
    assert [simhash(t) for t in TEXTS] == [_plain_fingerprint(t) for t in TEXTS]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("crowded", [0, 32])
def test_links_connect_what_all_pairs_do(spark, distance, crowded):
    draw, prints = random.Random(distance), []
    for _ in range(25):
        at = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 12])):  # walks whose steps are near the limit
            prints.append(at)
            for b in draw.sample(range(64), draw.randint(1, distance + 1)):
                at ^= 1 << b
    signed = {k: p - (1 << 64) if p >> 63 else p for k, p in enumerate(dict.fromkeys(prints))}
    rows = spark.createDataFrame([(p, k) for k, p in signed.items()], "fingerprint long, vertex long")
    links = [(r["src"], r["dst"]) for r in fingerprint_links(rows, distance, crowded).collect()]
    assert all(((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= distance for a, b in links)
    linked = {k: k for k in signed}
    for _ in signed:
        for a, b in links:
            linked[a] = linked[b] = min(linked[a], linked[b])
    assert linked == _groups(signed, distance)


def test_links_of_many_close_fingerprints_are_not_broadcast(spark, tmp_path):
    # Made-up fingerprints in pairs that differ in one bit, so that they meet at many anchors.
    pairs = F.xxhash64(F.floor(F.col("id") / 2)).bitwiseXOR(F.col("id") % 2)
    spark.range(2000).select(pairs.alias("fingerprint"), F.col("id").alias("vertex")).write.parquet(str(tmp_path / "prints"))
    links = fingerprint_links(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, links.collect())) == [(k, k + 1) for k in range(0, 2000, 2)]


def test_groups_of_documents(spark, tmp_path):
    docs = documents(spark)
    got = near_duplicates(docs, str(tmp_path / "a")).collect()
    want = _groups({k: _plain_fingerprint(t) for k, t in enumerate(TEXTS)}, 2)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(got) == docs.count()
    kept = drop_near_duplicates(docs, str(tmp_path / "b"))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(no_documents(spark), str(tmp_path / "c")).collect() == []

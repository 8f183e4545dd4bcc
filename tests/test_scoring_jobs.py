"""Jobs that train, store and apply models without knowledge of the future, and combined embeddings."""

import math

import pytest
from riskloom.operators.evaluation import average_precision
from riskloom.plans import models as mp
from riskloom.plans.common import load_bronze
from riskloom.sources.readers import read_kyc


def test_combined_embeddings_keep_shared_devices_together(spark, sf_dir):
    vectors = {r["account_id"]: r["embedding"] for r in mp.combined_embeddings_job(spark, sf_dir).collect()}
    bronze = load_bronze(spark, sf_dir)
    assert vectors.keys() == {r[0] for r in bronze.select("account_id").distinct().collect()}
    assert all(len(v) == 128 and all(map(math.isfinite, v)) for v in vectors.values())
    devices = {}
    for account, device in bronze.where("device_id is not null").select("account_id", "device_id").distinct().collect():
        devices.setdefault(device, []).append(account)
    pairs = [(a, b) for users in devices.values() if len(users) <= 50 for a in users for b in users if a < b]
    ids = sorted(vectors)
    others = [(ids[k], ids[(k * 7 + 3) % len(ids)]) for k in range(len(ids))]

    def likeness(pairs):
        def cosine(a, b):
            return sum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b) or 1)
        return sum(cosine(vectors[a], vectors[b]) for a, b in pairs) / len(pairs)

    assert likeness(pairs) > likeness(others) + 0.1

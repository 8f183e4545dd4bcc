"""Neighbour features against all pairs of accounts, with small and crowded devices."""

import random

import pytest

from riskloom.operators.graph import neighbour_features
from riskloom.plans import graphs as gp
from tests.oracle import assert_same


def test_job_matches_reference_sql(spark, data_root):
    assert_same(gp.neighbour_features_job(spark, f"{data_root}/sf0.001"), gp.NEIGHBOUR_FEATURES_SQL, f"{data_root}/sf0.001")


@pytest.mark.parametrize("seed", range(4))
def test_overlapping_hubs_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    # Hubs that share accounts, chains of small devices between them, and accounts without any device.
    rows = [(f"a{draw.randrange(60)}", draw.choice([None, *[f"hub{k}" for k in range(3)] * 2, *[f"d{k}" for k in range(40)]]),
             draw.choice([0, 1, None])) for _ in range(130)]
    found = neighbour_features(spark.createDataFrame(rows, "account_id string, device_id string, is_fraud int"), hub_limit=3)
    devices, labels = {}, {}
    for account, device, label in rows:
        devices.setdefault(account, set()).update({device} - {None})
        labels.setdefault(account, []).extend([label] * (label is not None))
    x = {a: sum(found) / len(found) if found else None for a, found in labels.items()}
    near = {a: {b for b in devices if b != a and devices[a] & devices[b]} for a in devices}
    for r in found.collect():
        a = r["account_id"]
        assert r["x"] == x[a]
        for name, hop in (("hop1", near[a]), ("hop2", set().union(*(near[b] for b in near[a])) - near[a] - {a})):
            rates = [x[b] for b in hop if x[b] is not None]
            assert r[f"{name}_count"] == len(hop), (a, name)
            assert r[f"{name}_mean"] == (pytest.approx(sum(rates) / len(rates)) if rates else None)
    assert found.count() == len(devices)

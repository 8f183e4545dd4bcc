"""Identity-graph jobs against DuckDB reference SQL, and laws of PageRank and components."""

import pytest

from riskloom.plans import graphs as gp
from tests.oracle import assert_same

CASES = [
    (gp.identity_graph_job, gp.IDENTITY_GRAPH_SQL),
    (gp.connected_components_job, gp.CONNECTED_COMPONENTS_SQL),
    (gp.ring_summary_job, gp.RING_SUMMARY_SQL),
    (gp.ring_members_job, gp.RING_MEMBERS_SQL),
    (gp.ring_loss_concentration_job, gp.RING_LOSS_CONCENTRATION_SQL),
    (gp.graph_degrees_job, gp.GRAPH_DEGREES_SQL),
    (gp.attach_graph_features_job, gp.ATTACH_GRAPH_FEATURES_SQL),
    (gp.device_account_matrix_job, gp.DEVICE_ACCOUNT_MATRIX_SQL),
    (gp.pagerank_job, gp.PAGERANK_SQL),
    (gp.propagate_risk_job, gp.PROPAGATE_RISK_SQL),
    (gp.snowball_from_fraud_job, gp.SNOWBALL_FROM_FRAUD_SQL),
    (gp.clustering_coefficient_job, gp.CLUSTERING_COEFFICIENT_SQL),
    (gp.ignored_hub_devices_job, gp.IGNORED_HUB_DEVICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_pagerank_sums_to_one(spark, sf_dir):
    total = sum(r["rank"] for r in gp.pagerank_job(spark, sf_dir).collect())
    assert abs(total - 1.0) < 1e-9


def test_components_match_union_find(spark):
    from riskloom.operators import graph as gr
    # A chain, a star, a lone vertex and a repeated edge, made up for the test.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("x", "z"), ("x", "y")]
    verts = sorted({v for e in edges for v in e} | {"lone"})
    vdf = spark.createDataFrame([(v, "k") for v in verts], "vertex string, kind string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: r["component"] for r in gr.connected_components(vdf, edf).collect()}
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in verts}

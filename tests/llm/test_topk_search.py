import numpy as np

from riskloom.llm.topk_search import quantise, search_block, top_k


def test_against_all_products(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(0, 0.15, (700, 24))
    x[50:90] = x[50]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(700, None), (720, [float("nan")] * 24), (740, [None] + [0.1] * 23), (760, [float("inf")] * 24), (780, []), (800, [0.5])]
    vectors = quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    whole = {r["vec_id"]: r["v"] + [0] * (24 - len(r["v"])) for r in vectors.collect()}
    assert set(whole) == {*range(700), 780, 800}
    want = []
    for q in (k for k in whole if k % 20 == 0):
        scores = sorted((-int(np.dot(whole[q], v)), k) for k, v in whole.items() if k != q)[:7]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_fewer_candidates_than_asked_for(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (20, [-5, 0])], "vec_id long, v array<long>")
    got = top_k(few, few.where("vec_id % 20 = 0"), 20)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 11), (0, 2, 20, -5), (20, 1, 0, -5), (20, 2, 1, -15)]
    assert top_k(few.limit(0), few).count() == 0


def test_a_proof_ends_the_search_early_with_the_same_result():
    draw = np.random.default_rng(4)
    x = np.floor(draw.normal(0, 8, (3000, 64))).astype(np.int64)
    ids = np.arange(3000)
    got = search_block(x[:40], ids[:40], x, ids, 5)
    scores = x[:40] @ x.T
    scores[np.arange(40), np.arange(40)] = -(1 << 40)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert got["vec_id"].tolist() == best.ravel().tolist()
    assert got["score"].tolist() == np.take_along_axis(scores, best, 1).ravel().tolist()

import math

import numpy as np

from deliverylens.llm.top_k import nearest


def test_matches_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(5, 16))
    rows = [(i, [float(x) for x in (centres[i % 5] + random.normal(size=16) * 0.3) / 5]) for i in range(3000)]
    rows += [(5000 + i, rows[i][1]) for i in range(50)] + [(6000, rows[7][1])] * 3
    odd = [(7000, None), (7100, [1.0, None] * 8), (7200, [math.nan] * 16), (7300, [math.inf] * 16), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    ids, x = np.array([r[0] for r in rows]), np.floor(1024 * np.array([r[1] for r in rows])).astype(int)
    expected = []
    for i in np.flatnonzero(ids % 100 == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:10]
        expected += [(ids[i], n + 1, ids[j], score[j]) for n, j in enumerate(order)]
    unique = lambda rows: sorted({tuple(map(int, r)) for r in rows if r[0] != 6000})
    assert unique(found) == unique(expected)
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_components_beyond_32_bits(spark):
    random = np.random.default_rng(4)
    x = np.round(random.normal(size=(300, 4)) * 1e5, 2)
    x[::7] *= 30  # floor(1024 * x) passes 2 ** 31
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    whole = np.floor(1024 * x).astype(np.int64)
    assert whole.max() > 2 ** 31
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()}
    for query in (0, 100, 200):
        score = whole @ whole[query]
        order = [j for j in np.lexsort((np.arange(300), -score)) if j != query][:10]
        assert [found[query, n + 1] for n in range(10)] == [(j, score[j]) for j in order]


def test_ties_of_a_repeated_query(spark):
    rows = [(100, [1.0]), (100, [1.0]), *((i, [1.0]) for i in range(20, 0, -1))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id = 100").limit(1)).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(i, 1024 ** 2) for i in range(1, 11)]

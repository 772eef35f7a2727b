import math

import numpy as np
from pyspark.sql import functions as F

from mediaflow.llm.vector_search import top_k_products


def test_as_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(700, 6)), 1))]
    rows += [(700 + i, [0.5] * 6) for i in range(40)] + [(800, None), (805, [1.0, None] * 3), (810, [math.nan] * 6), (815, [math.inf] * 6),
                                                         (820, [1.0, 2.0]), (821, [3.0, -1.0]), (825, []), (None, [9.0] * 6), (5, rows[5][1])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    found = top_k_products(vectors, F.col("vec_id") % 5 == 0, k=7)
    usable = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k_products(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []

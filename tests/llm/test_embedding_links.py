"""Cap filters against comparing all vectors with all."""

import random

import numpy as np

from cidspark.llm.embedding_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute(rows, least=0.98):
    ok = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    links, root = {}, {id(r): r[0] for r in ok}
    near = [(a, b) for a in ok for b in ok if a is not b and a[2] == b[2] and len(a[1]) == len(b[1]) and np.dot(a[1], b[1]) / np.sqrt(np.dot(a[1], a[1]) * np.dot(b[1], b[1])) >= least]
    for a, _ in near:
        links[id(a)] = links.get(id(a), 0) + 1
    for _ in range(20):
        for a, b in near:
            root[id(a)] = root[id(b)] = min(root[id(a)], root[id(b)])
    return sorted((r[0], links.get(id(r), 0), root.get(id(r), r[0])) for r in rows)


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    random.seed(1)
    rows = []
    for k in range(60):
        base = rng.standard_normal(48)
        for _ in range(random.choice([1, 1, 3, 8])):
            rows.append((len(rows), np.float32(base + rng.standard_normal(48) * random.choice([0, 0.12, 0.2])).tolist(), k % 3, "x"))
    rows += [(r[0] + 1000, r[1], r[2], None) for r in rows[:20]] + [rows[0], (-1, rows[0][1], None, None), (-2, [2 * x for x in rows[5][1]], rows[5][2], None)]
    rows += [(2000, None, 1, None), (2001, [], 1, None), (2002, [0.0] * 48, 1, None), (2003, [None] + [1.0] * 47, 1, None), (2004, [float("nan")] * 48, 1, None), (2005, [float("inf")] * 48, 1, None), (2006, [1.0, 2.0, 3.0], 1, None), (2007, [1.0, 2.0, 3.1], 1, None)]
    got = linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []

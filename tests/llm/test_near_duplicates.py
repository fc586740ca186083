"""Dart signatures and groups against exact similarities of all pairs."""

import random

import numpy as np
import pytest

from cidspark.llm import near_duplicates as nd


@pytest.mark.parametrize("counted", [False, True])
def test_darts_agree_as_often_as_sets_are_similar(counted):
    rng = np.random.default_rng(2)
    for n in (3, 40, 3000):
        ids = rng.integers(1, 2**63, n, dtype=np.uint64)
        a, b = rng.integers(0, 6 if counted else 2, (2, n)).astype(float)
        b = np.where(rng.random(n) < 0.7, a, b)
        same = [nd.earliest_darts(ids[w > 0], w[w > 0], 2000) for w in (a + (np.arange(n) == 0), b + (np.arange(n) == 0))]
        a[0] += 1
        b[0] += 1
        assert np.mean(same[0] == same[1]) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05)


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = [runs(t) for _, t in rows]
    group = [r[0] for r in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for _ in range(12):
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    return sorted((r[0], g) for r, g in zip(rows, group, strict=True))


def make_rows():
    random.seed(6)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(25):
        base = random.choices(vocabulary, k=random.choice([3, 30, 150]))
        for _ in range(random.choice([1, 2, 12])):
            text = list(base)
            for _ in range(random.choice([0, 1, 2])):
                text[random.randrange(len(text))] = "edit"
            rows.append((len(rows), " ".join(text)))
    long = " ".join(random.choices(vocabulary, k=40000))
    return rows + [(500, long), (501, long.upper() + " end"), (502, None), (503, None), (504, ""), (505, " \n"), (506, "one"), (507, "One"), rows[0]]


def test_groups_equal_brute_force(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(*r, 1, 2, 3, True) for r in rows], "doc_id long, text string, node int, _id int, _hash int, _kept boolean")
    got = nd.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == brute(rows)
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in brute(rows)})


def test_members_of_a_large_group_meet_only_if_they_can_be_similar(spark):
    # Numbers stand for shingles: copies of one text with random edits, a third of which have an edited copy of their own.
    random.seed(8)
    sets = {0: set(range(100))}
    for node in range(1, 400):
        origin = sets[random.randrange(1, node)] if node > 1 and random.random() < 0.33 else sets[0]
        edits = random.randrange(4, 16)
        sets[node] = set(random.sample(sorted(origin), len(origin) - edits)) | {1000 * node + k for k in range(random.randrange(edits, edits + 3))}

    def near(a, b):
        return len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])

    members = [(0, node, 0 if near(0, node) else node) for node in sets]
    component = {node: c for _, node, c in members}
    similar = {(a, b) for a in sets for b in range(1, a) if component[a] != component[b] and near(a, b)}
    table = spark.createDataFrame([(node, sorted(s)) for node, s in sets.items()], "node long, set array<int>")
    pairs = nd.alike_deviations(spark.createDataFrame(members, "hub long, node long, component long"), table, 0.8).collect()
    apart = sum(component[a] != component[b] for a in sets for b in range(1, a))
    assert similar and similar <= {(r.a, r.b) for r in pairs}
    assert len(pairs) == len(set(pairs)) < apart / 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(docs).collect() == [] and nd.without_near_duplicates(docs).collect() == []

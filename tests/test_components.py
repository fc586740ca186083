"""Connected components against a plain union-find."""

import random

from cidspark.operators.components import connected_components


def plain(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_random_links(spark):
    random.seed(3)
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1100)]
    links += [(random.randint(2000, 2300), random.randint(2000, 2300)) for _ in range(150)] + [(5, 5), (None, 1), (7, 6), (7, 6)]
    random.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(got) == len({r.node for r in got}) and {r.node: r.component for r in got} == plain(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0

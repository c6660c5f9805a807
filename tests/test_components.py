"""Connected components against a plain search."""

import random

from leadforge.operators.components import connected_components


def test_components_equal_a_plain_search(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    links += [(k, k + 1) for k in range(1000, 1100)] + [(2000, k) for k in range(2001, 2050)] + [(5, 5), (None, 3), (9000, None)]
    smallest = {x: x for link in links for x in link if None not in link and link[0] != link[1]}
    for _ in range(200):
        for a, b in links:
            if a in smallest and b in smallest:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} | {x: x for x, y in smallest.items() if x == y} == smallest
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0

"""Connected components against a plain search."""

import numpy as np

from quarry.llm.components import components


def by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        reached = [start] if start not in found else []
        for node in reached:
            if node not in found:
                found[node] = start
                reached += near[node]
    return found


def test_components_of_paths_stars_and_random_links_over_many_tasks(spark):
    rng = np.random.default_rng(3)
    path = rng.permutation(400).tolist()  # a long path whose links are spread over all tasks
    links = list(zip(path, path[1:])) + [(1000, 1000 + k) for k in range(1, 300)] + (2000 + rng.integers(0, 600, (400, 2))).tolist()
    links = [tuple(map(int, links[i])) for i in rng.permutation(len(links))] + [(-5, -9), (-5, -9), (4000, 4000)]
    found = components(spark.createDataFrame(links, "a long, b long").repartition(40))
    expected = {node: root for node, root in by_search(links).items() if node != root}
    assert {r["node"]: r["root"] for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0

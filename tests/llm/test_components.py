"""Connected components against a plain search, on made-up links."""

import random

import pytest

from skylark.llm import components


def plain(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("held", [1 << 20, 4])
def test_components_match_a_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr(components, "JOINED_LINKS", held)
    rng = random.Random(5)
    nodes = [k * 7 - 600 for k in range(200)]
    links = [(nodes[rng.randrange(120)], nodes[rng.randrange(120)]) for _ in range(70)]
    links += [(nodes[k + 1], nodes[k]) for k in range(120, 150)]  # a chain
    links += [(nodes[199], nodes[k]) for k in range(160, 190)] + [(nodes[3], nodes[3])]  # a hub, a link to itself
    rng.shuffle(links)
    table = spark.createDataFrame([(n, -n) for n in nodes], "node long, label long")
    found = components.connected(table, spark.createDataFrame(links, "a long, b long").repartition(9))
    root = plain(nodes, links)
    want = {n: min(-m for m in nodes if root[m] == root[n]) for n in nodes}
    rows = found.collect()
    assert len(rows) == len(nodes) and {r["node"]: r["label"] for r in rows} == want
    none = components.connected(table, spark.createDataFrame([], "a long, b long"))
    assert {tuple(r) for r in none.collect()} == {(n, -n) for n in nodes}


def test_few_jobs_join_up_a_chain(spark):
    context = spark.sparkContext
    nodes = spark.createDataFrame([(k, k) for k in range(300)], "node long, label long")
    links = spark.createDataFrame([(k + 1, k) for k in range(299)], "a long, b long").coalesce(1)
    context.setJobGroup("chain", "components of a chain")
    try:
        found = components.connected(nodes, links).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r["label"] for r in found} == {0} and len(found) == 300
    # Every job leaves its record with the driver.
    assert len(context.statusTracker().getJobIdsForGroup("chain")) <= 12

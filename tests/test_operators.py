"""Relational operators and identity groups against brute-force versions."""

import random

from pyspark.sql import functions as F

from tunekeep.operators.components import connected_components
from tunekeep.operators.dedupe import asc_nulls_first, keep_first
from tunekeep.operators.setops import union_with_precedence
from tunekeep.plans.identity import media_identity_groups
from tunekeep.session import ensure_checkpoint_dir


def test_keep_first_total_order(spark):
    rows = [("k", 2, None), ("k", 1, "b"), ("k", 1, None), ("j", 5, "a")]
    df = spark.createDataFrame(rows, "key string, r int, e string")
    got = sorted(tuple(r) for r in keep_first(df, ["key"], [F.col("r"), *asc_nulls_first("e")])
                 .collect())
    assert got == [("j", 5, "a"), ("k", 1, None)]


def test_union_precedence(spark):
    a = spark.createDataFrame([("k", "first")], "key string, v string")
    b = spark.createDataFrame([("k", "second"), ("m", "only")], "key string, v string")
    got = sorted(tuple(r) for r in union_with_precedence([a, b], ["key"]).collect())
    assert got == [("k", "first"), ("m", "only")]


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_random_graph(spark):
    ensure_checkpoint_dir(spark)
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges += chain
    all_nodes = sorted({x for e in edges for x in e})
    want = brute_components([e for e in edges if e[0] != e[1]], all_nodes)
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    linked = {n for e in edges if e[0] != e[1] for n in e}
    assert got == {n: want[n] for n in linked}


def test_media_identity_groups_brute_force(spark, sf_dir):
    from tunekeep.plans.migration import video_urls
    from tunekeep.sources.catalog import Catalog
    cat = Catalog(spark, sf_dir)
    vids = {r.video_id: r.youtube_url for r in video_urls(cat.videos,
                                                          "https://tube.example/watch?v=").collect()}
    ds = [(r.id, r.source_uri, r.old_video_id) for r in
          cat.datasources.filter("source_name = 'youtube'").collect()]
    nodes = [f"V{v}" for v in vids] + [f"D{d}" for d, _, _ in ds]
    edges = []
    by_url = {}
    for v, u in vids.items():
        if u is not None:
            by_url.setdefault(u, []).append(f"V{v}")
    for d, u, old in ds:
        if u is not None:
            by_url.setdefault(u, []).append(f"D{d}")
        if old is not None and old in vids:
            edges.append((f"D{d}", f"V{old}"))
    for members in by_url.values():
        edges += [(members[0], m) for m in members[1:]]
    want = brute_components(edges, nodes)
    sizes = {}
    for n, g in want.items():
        sizes[g] = sizes.get(g, 0) + 1
    got = {r.node_key: (r.group_key, r.group_size)
           for r in media_identity_groups(spark, sf_dir).collect()}
    assert got == {n: (g, sizes[g]) for n, g in want.items()}


def test_positions_split_a_hot_group(spark):
    from tunekeep.operators.ranking import positions
    # One group holds most rows, so it spans several range partitions.
    rows = [("hot", i % 37, f"id{i:05d}") for i in range(3000)]
    rows += [("cold", 1, "a"), ("cold", 1, "b"), ("cold", None, "c")]
    df = spark.createDataFrame(rows, "g string, c int, i string")
    order = [F.col("c").desc_nulls_last(), F.col("i").asc()]
    got = {(r.g, r.i): r.position for r in positions(df, ["g"], order, parts=8).collect()}
    want = {}
    for g in ("hot", "cold"):
        members = sorted((r for r in rows if r[0] == g),
                         key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for k, r in enumerate(members, start=1):
            want[(g, r[2])] = k
    assert got == want


def test_components_of_inputs_that_are_already_stars(spark):
    ensure_checkpoint_dir(spark)
    edges = [("y", "x"), ("b", "c"), ("b", "d"), ("q", "p"), ("r", "p")]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {"x": "x", "y": "x", "b": "b", "c": "b", "d": "b", "p": "p", "q": "p",
                   "r": "p"}


def test_the_join_of_a_hub_is_split(spark):
    """Most edges of this graph meet in one node."""
    from tunekeep.operators import components
    from tunekeep.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    numbers = spark.range(1, 60_000).repartition(8)
    edges = numbers.selectExpr("id a", "if(id < 50000, 0, id - id % 10) b").filter("a != b").checkpoint()
    # Small stars look at smaller neighbours only, so their hub is the largest node.
    to_largest = numbers.selectExpr("if(id < 50000, 100000, id) a", "if(id < 50000, id, id - id % 10) b").checkpoint()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for moved in (components._large_star(edges), components._small_star(to_largest)):
            moved.collect()
            assert "skew=true" in moved._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        found = components.connected_components(edges).groupBy("component").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert {r.component: r["count"] for r in found} == {0: 50_000, **{k: 10 for k in range(50_000, 60_000, 10)}}

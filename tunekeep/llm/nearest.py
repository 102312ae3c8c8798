"""Nearest neighbours by inner product through balanced posting lists.

Cluster centres are fitted on a bounded sample; every vector is then indexed.
A vector near a border is stored in several lists.  Centres are found by a
best-first walk over an in-memory graph of neighbouring centres, and a query
reads those lists whose centres are nearly as close as the closest.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekeep.llm.similar_vectors import matrix
from tunekeep.operators.staging import staged

# Vectors that the centres are fitted on, at most.
SAMPLE = 20_000
LISTS = 64
# Fewer lists are made if they would hold fewer vectors of the sample than this.
LEAST_SIZE = 100
REPLICAS = 4
REPLICA_RATIO = 1.1
# A query reads at least so many lists, and all whose distance ratio is below the bound.
LEAST_LISTS = 12
QUERY_RATIO = 1.08
# Centres that the walk keeps in view, and neighbours of each centre in the graph.
VIEW = 32
NEIGHBOURS = 12
# A longer list is read in blocks of about this many vectors.
BLOCK_VECTORS = 16_384
# The queries of a list are dealt out too if there are more than about this many.
BLOCK_QUERIES = 16_384


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Add a coordinate that gives all vectors one length: the largest product is then the nearest."""
    x = x / longest
    return np.concatenate([x, np.sqrt(np.maximum(1 - (x * x).sum(axis=1, keepdims=True), 0))], axis=1)


def balanced_centres(x: np.ndarray, lists: int, rounds: int = 15) -> np.ndarray:
    """Cluster centres by k-means, with a charge on clusters that hold more than their share."""
    x = np.unique(x, axis=0)
    random = np.random.default_rng(0)
    lists = max(1, min(lists, len(x) // LEAST_SIZE))
    centres = x[random.choice(len(x), lists, replace=False)]
    charge = np.zeros(lists)
    for _ in range(rounds):
        own = (x @ centres.T - 0.5 * (centres ** 2).sum(axis=1) - charge).argmax(axis=1)
        sizes = np.bincount(own, minlength=lists)
        charge += 0.01 * (sizes * lists / len(x) - 1)
        charge -= charge.min()
        for k in range(lists):
            centres[k] = x[own == k].mean(axis=0) if sizes[k] else x[random.integers(len(x))]
    return centres


class CentreGraph:
    def __init__(self, centres: np.ndarray):
        self.centres = centres
        squares = (centres ** 2).sum(axis=1)
        apart = squares[:, None] - 2 * centres @ centres.T + squares
        near = np.argsort(apart, axis=1)[:, 1:NEIGHBOURS + 1]
        links = [set(row.tolist()) for row in near]
        for k, row in enumerate(near):
            for other in row.tolist():
                links[other].add(k)
        # A ring keeps the graph in one piece.
        for k in range(len(centres) - 1):
            links[k].add(k + 1)
            links[k + 1].add(k)
        self.links = links
        self.start = int(((centres - centres.mean(axis=0)) ** 2).sum(axis=1).argmin())

    def nearest(self, x: np.ndarray) -> list[tuple[float, int]]:
        """(distance, centre) of the nearest centres in view, in order."""
        distance = float(((self.centres[self.start] - x) ** 2).sum())
        seen, ahead, view = {self.start}, [(distance, self.start)], [(-distance, self.start)]
        while ahead:
            distance, centre = heappop(ahead)
            if len(view) >= VIEW and distance > -view[0][0]:
                break
            fresh = list(self.links[centre] - seen)
            seen.update(fresh)
            if fresh:
                for other, own in zip(fresh, ((self.centres[fresh] - x) ** 2).sum(axis=1).tolist()):
                    if len(view) < VIEW or own < -view[0][0]:
                        heappush(ahead, (own, other))
                        heappush(view, (-own, other))
                        if len(view) > VIEW:
                            heappop(view)
        return sorted(((-d) ** 0.5 if d < 0 else 0.0, c) for d, c in view)


def within_ratio(near: list[tuple[float, int]], ratio: float, least: int, most: int) -> list[int]:
    bound = near[0][0] * ratio
    return [c for k, (d, c) in enumerate(near[:most]) if k < least or d <= bound]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int = LISTS,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first
    and ties to the smaller id; a query never finds its own id.  All vectors
    must have one length.  Rows without an id, and vectors that are null, empty,
    zero or hold a null, NaN or infinite component, take no part; repeated ids
    count once.  Other columns are ignored.
    """
    def sound(rows):
        return (rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
                .filter(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
                    "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
                .dropDuplicates(["id"]))

    indexed, asked = sound(vectors), sound(queries)
    sample = indexed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    longest = indexed.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x.cast("double"))))).first()[0]
    kind = indexed.schema["vector"].dataType.simpleString()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = balanced_centres(lifted(matrix(sample.column("vector")), longest), lists)

    def deal(ratio, least, most, queries):
        def dealt(batches):
            graph = CentreGraph(centres)
            for batch in batches:
                x = matrix(pa.chunked_array([batch.column("vector")])) if len(batch) else np.empty((0, 1))
                if queries:
                    x = np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, 1)))
                else:
                    x = lifted(x, longest)
                chosen = [within_ratio(graph.nearest(row), ratio, least, most) for row in x]
                rows = np.repeat(np.arange(len(x)), [len(c) for c in chosen])
                for at in range(0, len(rows), 10_000):
                    part = batch.take(pa.array(rows[at:at + 10_000]))
                    own = np.concatenate([np.empty(0, int), *chosen])[at:at + 10_000]
                    yield part.append_column("list", pa.array(own, pa.int32()))
        return dealt

    fields = f"id long, vector {kind}, list int"
    postings = staged(indexed.mapInArrow(deal(REPLICA_RATIO, 1, REPLICAS, False), fields), "postings")
    routed = staged(asked.mapInArrow(deal(QUERY_RATIO, LEAST_LISTS, VIEW, True), fields), "routed-queries")

    def blocks(rows, size):
        """In how many blocks of about ``size`` rows each list is dealt; one row per list comes to the driver."""
        counts = {row["list"]: -(-row["count"] // size) for row in rows.groupBy("list").count().collect()}
        return F.element_at(F.array(*[F.lit(counts.get(c, 1)) for c in range(len(centres))]), F.col("list") + 1).cast("int")

    def in_blocks(rows, own, own_blocks, other, other_blocks):
        """Each row in its own block, once for every block of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), own_blocks).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), other_blocks - 1))))

    vector_blocks, query_blocks = blocks(postings, BLOCK_VECTORS), blocks(routed, BLOCK_QUERIES)
    stored = in_blocks(postings, "block", vector_blocks, "query_block", query_blocks)
    routed = in_blocks(routed, "query_block", query_blocks, "block", vector_blocks)

    def scan(held, wanted):
        found = [], [], []
        if len(held) and len(wanted):
            held = held.sort_by("id")
            ids, x = held.column("id").to_numpy(), matrix(held.column("vector"))
            own = wanted.column("id").to_numpy()
            y = matrix(wanted.column("vector"))
            for at in range(0, len(own), 256):
                scores = y[at:at + 256] @ x.T
                for query, asked_for, row in zip(own[at:at + 256], y[at:at + 256], scores):
                    row[ids == query] = -np.inf
                    bound = np.partition(row, -k)[-k] if len(row) > k else np.finfo(float).min
                    best = np.flatnonzero((row >= bound - 1e-12 * abs(bound)) & (row > -np.inf))
                    # Summed one by one, equal vectors get equal scores.
                    exact = (x[best] * asked_for).sum(axis=1)
                    order = np.argsort(-exact, kind="stable")[:k]
                    found[0].append(np.full(len(order), query))
                    found[1].append(ids[best[order]])
                    found[2].append(exact[order])
        parts = [np.concatenate(f) if f else np.empty(0) for f in found]
        return pa.table({"query_id": pa.array(parts[0].astype(np.int64)), "vec_id": pa.array(parts[1].astype(np.int64)),
                         "score": pa.array(parts[2].astype(np.float64))})

    found = (stored.groupBy("list", "block", "query_block").cogroup(routed.groupBy("list", "block", "query_block"))
             .applyInArrow(scan, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A vector may have been found in several lists.
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))

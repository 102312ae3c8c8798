"""Near-duplicate embeddings: lattice cells propose pairs, exact cosines decide.

Every vector is projected to eight dimensions several times over and each
projection is decoded to the nearest point of the E8 lattice, its cell.  A
vector is stored in its own cell and also looks into the neighbouring cells
nearest to it.  Vectors that meet in a cell and agree in enough sign bits of a
short sketch become candidates; candidates are compared by cosine in double
precision.  A pair at a cosine of exactly 0.9 is missed by all tables with a
probability of about 1e-3, closer pairs far less often; unrelated vectors meet
in one of the tables with a probability of about 4%.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.llm.staging import in_block_pairs, whole_groups
from tunekeep.llm.words import SHORT_POWERS, mix
from tunekeep.operators.components import connected_components
from tunekeep.operators.staging import staged
from tunekeep.session import ensure_checkpoint_dir

TABLES = 16
PROBES = 3
CELL_WIDTH = 1.4
SKETCH_BITS = 256
# Standard deviations by which a sketch may differ more than expected.
SKETCH_MARGIN = 5
CELL_ROWS = 8192
BLOCK_VECTORS = 4096


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even coordinate sum, for each row."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice: even-sum integers, or those moved by one half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def e8_neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice."""
    pairs = [(i, j, s, t) for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, s, t) in zip(whole, pairs):
        row[i], row[j] = s, t
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0])
    return np.concatenate([whole, half])


def cells(units: np.ndarray, table: int) -> np.ndarray:
    """Keys of each unit vector's own cell and of its nearest neighbouring cells in one table."""
    turn = np.random.default_rng([table, units.shape[1]]).normal(size=(units.shape[1], 8))
    x = units @ turn / CELL_WIDTH
    own = nearest_e8(x)
    ways = e8_neighbours()
    nearest = np.argpartition(-((x - own) @ ways.T), PROBES, axis=1)[:, :PROBES]
    points = np.concatenate([own[:, None], own[:, None] + ways[nearest]], axis=1)
    codes = (2 * points).astype(np.int64).view(np.uint64)
    seed = np.uint64(table * 65_537 + units.shape[1])
    return mix(mix((codes * SHORT_POWERS[:8]).sum(axis=2, dtype=np.uint64)) + seed).view(np.int64)


def sketches(units: np.ndarray) -> np.ndarray:
    planes = np.random.default_rng(units.shape[1]).normal(size=(units.shape[1], SKETCH_BITS))
    return np.packbits(units @ planes > 0, axis=1)


def joined_roots(pairs: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix reaches."""
    root = np.arange(len(pairs))
    for row in np.flatnonzero(pairs.any(axis=1)):
        near = np.unique(root[np.append(np.flatnonzero(pairs[row]), row)])
        if len(near) > 1:
            root[np.isin(root, near)] = near[0]
    return root


def near_roots(groups: np.ndarray, ids: np.ndarray, own: np.ndarray, bits: np.ndarray,
               most_bits: float) -> np.ndarray:
    """For each row, a row that it reaches through near sketches within its group; one for all it reaches.

    Rows are sorted by group.  Every row is compared with the next one of its
    group, then with the one after that, and so on, for all groups at once.
    Pairs already joined are not compared again, nor are two probes (``own``
    false) or two rows of one id.
    """
    size = len(groups)
    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    end = np.repeat(np.append(cuts[1:], size), np.diff(np.append(cuts, size)))
    root = np.arange(size)

    def top(row):
        while root[row] != row:
            row = root[row]
        return row

    rows, step = np.arange(size), 1
    while len(rows := rows[rows + step < end[rows]]):
        low, high = rows, rows + step
        open_pairs = (own[low] | own[high]) & (ids[low] != ids[high]) & (root[low] != root[high])
        low, high = low[open_pairs], high[open_pairs]
        near = np.bitwise_count(bits[low] ^ bits[high]).sum(axis=1) <= most_bits
        if near.any():
            for x, y in zip(low[near], high[near]):
                x, y = top(x), top(y)
                root[max(x, y)] = min(x, y)
            while (root != root[root]).any():
                root = root[root]
        step += 1
    return root


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept`` (the vector represents its component).
    Vectors that are null, empty, zero or hold a null, NaN or infinite component
    have no links; nor have vectors of different length with each other, or rows
    without an id.  Other columns of ``vectors`` are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    sound = source.filter(F.col("id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    distinct = staged(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    # Sketches of a pair at the threshold differ in a binomial number of bits.
    share = float(np.arccos(least_cosine) / np.pi)
    most_bits = SKETCH_BITS * share + SKETCH_MARGIN * (SKETCH_BITS * share * (1 - share)) ** 0.5

    def place(batches):
        for batch in batches:
            ids, lists = batch.column("id").to_numpy(), batch.column("vector")
            lengths = np.array([len(x) for x in lists])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                units = matrix(pa.chunked_array([lists.take(pa.array(rows))]))
                # Scaled first, so that squares neither overflow nor vanish.
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                marks = pa.array([x.tobytes() for x in sketches(units)], pa.binary())
                keys = np.concatenate([cells(units, table) for table in range(TABLES)], axis=1)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), marks, pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                    names=["id", "sketch", "cells"])

    def meet(batches):
        for table in whole_groups(batches, "task"):
            own, ids = table.column("own").to_numpy(), table.column("id").to_numpy()
            bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(own), -1)
            root = near_roots(table.column("task").to_numpy(), ids, own, bits, most_bits)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])],
                                             names=["a", "b"])

    # Written with one row for each vector; each table's first cell is the vector's own.
    placed = (staged(distinct.mapInArrow(place, "id long, sketch binary, cells array<long>"), "cells")
              .select("id", "sketch", F.posexplode("cells").alias("turn", "cell"), F.lit(1).alias("one")))
    dealt = (in_block_pairs(placed, "cell", "id", "one", CELL_ROWS)
             .select(F.xxhash64("cell", "low", "high").alias("task"), "id",
                     (F.col("turn") % (PROBES + 1) == 0).alias("own"), "sketch"))
    candidates = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(meet, "a long, b long")
    clusters = connected_components(candidates.distinct())

    def compare(table):
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        x = matrix(table.column("vector"))
        x /= np.abs(x).max(axis=1, keepdims=True)
        norms = np.sqrt((x * x).sum(axis=1))
        linked = x @ x.T / norms[:, None] / norms >= least_cosine
        np.fill_diagonal(linked, False)
        if table.column("low")[0] != table.column("high")[0]:
            linked &= block[:, None] != block
        links, root = linked @ copies, joined_roots(linked)
        kept = links > 0
        return pa.table({"id": ids[kept], "root": ids[root[kept]], "links": links[kept]})

    members = distinct.join(clusters.select(F.col("node").alias("id"), F.col("component").alias("part")), "id")
    found = staged(in_block_pairs(members.withColumn("one", F.lit(1)), "part", "id", "one", BLOCK_VECTORS)
                   .groupBy("part", "low", "high").applyInArrow(compare, "id long, root long, links long"), "links")
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = staged(distinct.join(reached.withColumnRenamed("node", "id"), "id", "left")
                   .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                   .select("vector", F.coalesce("component", "id").alias("reached"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "outcomes")
    component = F.when(F.col("id").isNotNull(), F.coalesce("reached", "id"))
    return (source.join(known, "vector", "left")
            .select(F.col("id").alias("vec_id"),
                    F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def embedding_links(spark, base_dir: str) -> DataFrame:
    """Links of the ``embeddings`` table at a cosine of 0.9 or more."""
    return similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))

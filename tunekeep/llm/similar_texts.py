"""Exact Jaccard links between documents, by groups of similar ones and their token unions.

Each document is its set of distinct word shingles.  Documents with equal sets
collapse into one.  MinHash keys partition the rest: documents that share a
key, directly or through others, are compared; a pair above the threshold is
kept apart with a probability below ``MISSED``.  Inside a partition, documents
lie in small groups of alike ones and the union of each group's shingles is
stored.  A document can only link with a member of a group if the group's union
covers enough of its own shingles, so only groups that pass this bound are
opened and compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.llm.staging import in_block_pairs
from tunekeep.llm.words import band_keys, mix, shingles
from tunekeep.operators.components import connected_components
from tunekeep.operators.joins import dealt_anew
from tunekeep.operators.staging import staged
from tunekeep.session import ensure_checkpoint_dir

# Chance that a pair exactly at the threshold shares no key.
MISSED = 1e-9
KEY_ROWS = 5
GROUP_SIZE = 32
# Shingles of the documents that one task compares with another such block.
BLOCK_SHINGLES = 1_000_000


def group_links(sets: list[np.ndarray], block: np.ndarray, copies: np.ndarray,
                percent: int, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted shingle sets: each set's number of links and the first set it reaches.

    With ``across``, only pairs of different values in ``block`` are compared.
    A link with a set that stands for several copies counts once for each.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    # Alike sets often share their least shingle, so sorting by it puts them in one group.
    order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], block))
    _, column, seen = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True,
                                return_counts=True)
    owner = np.repeat(np.arange(count), sizes[order])
    shared = seen[column] > 1
    column, owner = column[shared], owner[shared]
    start = np.searchsorted(owner, np.arange(count + 1))
    size, part, weight = sizes[order], block[order], copies[order]
    mark = np.zeros(len(seen), bool)
    links, root = np.zeros(count, np.int64), np.arange(count)
    for low in range(0, count, GROUP_SIZE):
        high = min(low + GROUP_SIZE, count)
        mark[column[start[low]:start[high]]] = True
        covered = np.bincount(owner[start[low]:][mark[column[start[low]:]]], minlength=count)
        mark[column[start[low]:start[high]]] = False
        queries = np.flatnonzero(100 * covered >= percent * size)
        queries = queries[(queries > low) & (covered[queries] > 0)]
        if not len(queries):
            continue
        within = np.zeros(count, bool)
        within[queries] = True
        taken = within[owner]
        near_column, near_owner = column[taken], owner[taken]
        for member in range(low, high):
            own = column[start[member]:start[member + 1]]
            mark[own] = True
            both = np.bincount(near_owner[mark[near_column]], minlength=count)
            mark[own] = False
            linked = (both > 0) & (100 * both >= percent * (size + size[member] - both))
            linked[:member + 1] = False
            if across:
                linked &= part != part[member]
            found = np.flatnonzero(linked)
            if len(found):
                links[found] += weight[member]
                links[member] += weight[found].sum()
                joined = np.unique(root[np.append(found, member)])
                root[np.isin(root, joined)] = joined[0]
    out_links, out_root = np.empty(count, np.int64), np.empty(count, np.int64)
    out_links[order], out_root[order] = links, order[root]
    return out_links, out_root


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose shingle sets have 100 * intersection >= percent * union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``n_links``
    (other rows linked directly) and ``component_id`` (the smallest id reachable
    by links, itself included).  Other columns of ``docs`` are ignored.  A null
    or blank text has no shingles and no links; a row without an id has neither
    links nor a component.  Rows that repeat an id count as one node of the graph.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands = math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** KEY_ROWS))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))

    def sign(batches):
        for batch in batches:
            out = []
            for text in batch.column("text").cast(pa.binary()):
                hashes = shingles(text.as_py(), size)
                digest = np.array([hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64)])
                out.append((len(hashes), digest.tobytes(),
                            band_keys(hashes, bands, KEY_ROWS) if len(hashes) else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[1] for x in out], pa.binary()),
                 pa.array([x[2] for x in out], pa.list_(pa.int64()))],
                names=["id", "text_key", "n", "digest", "keys"])

    signed = staged(source.mapInArrow(
        sign, "id long, text_key long, n long, digest binary, keys array<long>"), "signatures")
    sets = staged(signed.filter("id is not null and n > 0").groupBy("n", "digest").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.count("*").alias("copies"),
        F.first("keys").alias("keys")).select("n", "digest", "first.*", "copies", "keys"), "sets")

    keyed = sets.select("id", F.explode("keys").alias("key"))
    leaders = (keyed.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .filter("leader < last").select("key", "leader"))
    alike = (keyed.join(dealt_anew(leaders, "key"), "key").filter("id != leader")
             .select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct())
    partitions = connected_components(alike).select(F.col("node").alias("id"), F.col("component").alias("part"))
    dealt = in_block_pairs(sets.drop("keys", "digest").join(partitions, "id"), "part", "id", "n", BLOCK_SHINGLES)

    def compare(table):
        rows = table.sort_by("id")
        ids, copies, low, high = (rows.column(c).to_numpy() for c in ("id", "copies", "low", "high"))
        once = np.unique(np.stack([ids, rows.column("text_key").to_numpy()]), axis=1, return_index=True)[1]
        texts = rows.column("text").cast(pa.binary())
        links, root = group_links([shingles(texts[int(i)].as_py(), size) for i in once],
                                  rows.column("block").to_numpy()[once], copies[once], percent, low[0] != high[0])
        ids, linked = ids[once], links > 0
        return pa.table({"id": ids[linked], "root": ids[root[linked]], "links": links[linked]})

    found = staged(dealt.join(source, ["id", "text_key"]).groupBy("part", "low", "high")
                   .applyInArrow(compare, "id long, root long, links long"), "links")
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = staged(
        sets.select("n", "digest", "id", "copies")
        .join(reached.withColumnRenamed("node", "id"), "id", "left")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .select("n", "digest", F.coalesce("component", "id").alias("reached"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "outcomes")
    return (signed.select("id", "n", "digest").join(known, ["n", "digest"], "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("reached", "id")).alias("component_id")))


def document_links(spark, base_dir: str) -> DataFrame:
    """Links of the ``documents`` table: sets of 4-word shingles, similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))

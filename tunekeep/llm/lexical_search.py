"""Ranked lexical search of a whole corpus for many items at once, in whole numbers.

Only terms of the items can score, so each document is reduced to its bag: how
often it holds each of these terms, and its length as a factor ``m``.  Documents
with the same bag and factor form a class: they score alike for every item.
Each class is scored once, and its members follow by ascending id.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekeep.operators.staging import staged

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
PIECE = 1 << 20
# Characters of items whose terms are held by a task at once; more items are searched in several passes.
ITEM_CHARACTERS = 20_000_000
# How much a document's length counts against the mean, in percent.
LENGTH_SHARE = 75
# Single scores (a class, a term it holds, an item with that term) that a task adds up at once.
AT_ONCE = 4_000_000


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text; only A-Z are lower-cased."""
    plain, counts, start = text.translate(SEPARATED), Counter(), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        counts.update(plain[start:end].split(b" "))
        start = end + 1
    counts.pop(b"", None)
    return counts


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of all terms ``n``, and the terms of ``vocabulary`` with their counts."""
    def counted(batches):
        for batch in batches:
            sizes, ends, flat = [], [0], []
            for text in batch.column("text").cast(pa.binary()):
                counts = term_counts(text.as_py() or b"")
                sizes.append(sum(counts.values()))
                for term in sorted(vocabulary[word] for word in counts.keys() & vocabulary.keys()):
                    flat.append(term)
                    flat.append(counts[words[term]])
                ends.append(len(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))], names=["doc_id", "n", "bag"])

    words = list(vocabulary)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, n long, bag array<int>")


def classes(documents: DataFrame, k: int) -> DataFrame:
    """The classes of equal ``bag`` and ``m``, each with its ``k`` smallest ids (``members``).

    No more members can be among an item's ``k`` best.  They are picked before
    the shuffle, so a class of any size stays small.  Rows meet by hash; bags
    are then compared themselves.
    """
    key = ["hash", "m", "bag"]
    rows = documents.withColumn("hash", F.xxhash64("m", "bag"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    first = rows.withColumn("place", place).filter(F.col("place") <= k)
    return first.groupBy(*key).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


class ItemIndex:
    """For each term the items that hold it, with the term's weight times its occurrences there."""

    def __init__(self, items: list[tuple[int, Counter]], vocabulary: dict[bytes, int], weights: np.ndarray):
        posts = sorted((vocabulary[term], place, times) for place, (_, counts) in enumerate(items) for term, times in counts.items())
        table = np.array(posts, np.int64).reshape(-1, 3)
        self.items = np.array([item for item, _ in items], np.int64)
        self.place, self.worth = table[:, 1], (table[:, 2] * weights[table[:, 0]]).astype(np.float64)
        self.first = np.searchsorted(table[:, 0], np.arange(len(vocabulary) + 1))
        self.spread = np.diff(self.first)

    def scores(self, owner: np.ndarray, term: np.ndarray, gain: np.ndarray, count: int) -> np.ndarray:
        """Scores of ``count`` classes (rows) for all items, exact while they are below 2**53."""
        spread = self.spread[term]
        start = np.cumsum(spread) - spread
        post = np.arange(int(spread.sum())) - np.repeat(start - self.first[term], spread)
        cell = np.repeat(owner * len(self.items), spread) + self.place[post]
        worth = self.worth[post] * np.repeat(gain.astype(np.float64), spread)
        return np.bincount(cell, worth, count * len(self.items)).reshape(count, -1)


def best_classes(scores: np.ndarray, k: int):
    """For each column, the rows of its ``k`` highest values above 0; the first rows among equal ones."""
    floor = np.partition(scores, -k, axis=0)[-k] if len(scores) > k else np.zeros(scores.shape[1])
    for item in np.flatnonzero(scores.max(axis=0) > 0):
        own = scores[:, item]
        above = np.flatnonzero(own > floor[item])
        level = np.flatnonzero(own == floor[item])[:k - len(above)] if floor[item] > 0 else above[:0]
        yield item, np.concatenate([above, level])


def class_scores(found: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of documents that may be among an item's ``k`` best."""
    def scored(batches):
        for batch in batches:
            lists, members = batch.column("bag"), batch.column("members").to_pylist()
            ends, flat = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy().astype(np.int64)
            m = batch.column("m").to_numpy()
            # Equal scores go by the smallest member.
            order = sorted(range(len(batch)), key=lambda row: members[row][0])
            work = np.array([index.spread[flat[ends[row]:ends[row + 1]:2]].sum() + len(index.items) for row in order])
            for part in np.split(np.array(order), np.flatnonzero(np.diff(np.cumsum(work) // AT_ONCE)) + 1):
                sizes = (ends[part + 1] - ends[part]) // 2
                owner = np.repeat(np.arange(len(part)), sizes)
                at = np.repeat(ends[part], sizes) + 2 * (np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
                term, times = flat[at], flat[at + 1]
                gain = 1_000_000_000 * times // (1000 * times + 8 * m[part][owner])
                scores = index.scores(owner, term, gain, len(part))
                rows = [(int(index.items[item]), doc, int(scores[row, item]))
                        for item, best in best_classes(scores, k) for row in best for doc in members[part[row]]]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names=["item_id", "doc_id", "score"])

    return found.mapInArrow(scored, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: list[tuple[int, str | None]], k: int) -> DataFrame:
    """The ``k`` best documents of each item in ``items``, in one pass over ``docs``."""
    counted = [(item, term_counts((text or "").encode())) for item, text in items]
    vocabulary = {term: place for place, term in enumerate(sorted(set().union(*(counts for _, counts in counted))))}
    rows = staged(bags(docs, vocabulary), "bags")
    total, length = rows.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary))
    terms = F.filter("bag", lambda _, place: place % 2 == 0)
    for row in rows.select(F.explode(terms).alias("term")).groupBy("term").count().toLocalIterator():
        held[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in held], np.int64)
    m = F.lit(100 - LENGTH_SHARE) + F.expr(f"({LENGTH_SHARE} * n * {total}L) div {max(length, 1)}L")
    found = classes(rows.filter((F.size("bag") > 0) & F.col("doc_id").isNotNull()).select("doc_id", "bag", m.alias("m")), k)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (class_scores(found, ItemIndex(counted, vocabulary, weights), k)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item, ``rank`` 1 first, equal scores by ascending ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  A null or empty text holds no term: such an item
    finds nothing, such a document is never found.  Repeated documents count and
    are listed each.  Documents without an id count as part of the corpus but are
    not listed.  Of items with the same id, the text that sorts first is searched;
    items without an id are left out.
    """
    spark = docs.sparkSession
    items = items.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    items = staged(items, "items")
    characters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + characters // ITEM_CHARACTERS
    found = []
    for turn in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).orderBy("item_id").collect()
        if own:
            found.append(search(docs, [(row.item_id, row.text) for row in own], k))
    nothing = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else nothing


def benchmark_matches(spark, base_dir: str) -> DataFrame:
    """The ten documents closest to each item of the ``benchmark`` table."""
    return ranked_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))

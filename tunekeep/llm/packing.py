"""Pack documents into training sequences by cutting-stock column generation.

Documents are cut into full sequences and a rest.  Rests fall into length
classes; a linear program over patterns (how many pieces of each class share a
sequence) minimises the number of sequences.  Short rests of equal length are
tied into bundles first, so that rounding to a class costs them little.  A knapsack recursion finds the
pattern worth adding, until none improves the program.  Rounded patterns are
then dealt to the pieces of each class by rank.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunekeep.llm.word_tokens import tokenizer_file, word_encoder
from tunekeep.operators.staging import staged

CLASSES = 256
# Pieces shorter than this share of a sequence are bundled, in bundles of up to twice the share.
SHORT = 1 / 8
# A bundle takes more pieces until rounding costs it no more than this share.
BUNDLE_LOSS = 0.01
# Ranks within one piece length are counted in this many separate slices, or in more so that
# a slice has no more than about SLICE_PIECES.
RANK_SLICES = 64
SLICE_PIECES = 1_000_000
# The program stops when no pattern can save more than this share of sequences.
TOLERANCE = 1e-3


def bundle(size: int, length: int, step: int) -> int:
    """How many pieces of ``size`` tokens to tie together, so that their total is just below a multiple of ``step``."""
    if size >= length * SHORT:
        return 1
    losses = [(-n * size % step) / (n * size) for n in range(1, int(2 * SHORT * length) // size + 1)]
    return next((n for n, loss in enumerate(losses, 1) if loss <= BUNDLE_LOSS), losses.index(min(losses)) + 1)


def best_pattern(worth: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of greatest total worth that fits, by dynamic programming over the capacity."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, side="right"))
        best[room] = best[room - 1]
        if fits:
            values = worth[:fits] + best[room - sizes[:fits]]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], last[room] = values[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], pattern


def cutting_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, so that every demanded piece has a place."""
    count = len(demand)
    if not count:
        return []
    base = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(base))
    used = inverse @ demand
    for _ in range(50 * count):
        worth = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(worth, sizes, capacity)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        if not np.isfinite(ratio[leaves]):
            break
        used -= ratio[leaves] * change
        used[leaves] = ratio[leaves]
        base[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    rest = demand.astype(np.int64).copy()
    patterns = []
    for column, times in zip(base.T.astype(np.int64), np.floor(np.maximum(used, 0) + 1e-9).astype(np.int64)):
        # Never more often than the pieces still to place can fill.
        times = min(times, int((rest[column > 0] // column[column > 0]).min()))
        if times:
            patterns.append((column, times))
            rest -= times * column
    while rest.any():
        room, column = capacity, np.zeros(count, np.int64)
        for k in np.flatnonzero(rest)[::-1]:
            column[k] = min(rest[k], room // sizes[k])
            room -= column[k] * sizes[k]
        times = int((rest[column > 0] // column[column > 0]).min())
        patterns.append((column, times))
        rest -= times * column
    return patterns


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, keep_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every token of ``docs`` into sequences of at most ``length`` tokens.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` closes each
    document, so a null or empty text is that one token.  Returns one row per
    piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and with ``keep_ids`` the token ``ids``.  Repeated rows are packed each; other
    columns of ``docs`` are ignored.
    """
    step = math.ceil(length / CLASSES)
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, mix long"
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                ids = batch.column(0)[at:at + 256].to_pylist()
                rows = []
                for doc_id, tokens in zip(ids, encoder.encode(batch.column(1)[at:at + 256].to_pylist())):
                    tokens += end
                    total = len(tokens) // 4
                    for start in range(0, total, length):
                        piece = tokens[4 * start:4 * (start + length)]
                        own = len(piece) // 4
                        # Short pieces keep their length, others are rounded up; the longest fill a sequence alone.
                        size = own if own < length * SHORT else min(-(-own // step), length // step) * step
                        rows.append((doc_id, start, own, zlib.crc32(piece), total, size, hash((doc_id, start)),
                                     np.frombuffer(piece, np.int32) if keep_ids else None))
                columns = list(zip(*rows))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "mix"]
                arrays = [pa.array(c, pa.int32() if name == "size" else pa.int64()) for name, c in zip(names, columns)]
                if keep_ids:
                    arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    pieces = staged(texts.mapInArrow(cut, fields + ", ids array<int>" * keep_ids), "pieces")

    # One row for each length, then one for each of its slices.
    slices = {size: max(RANK_SLICES, -(-count // SLICE_PIECES)) for size, count in pieces.groupBy("size").count().collect()}
    parts = F.create_map(*[F.lit(x) for pair in (slices or {0: 1}).items() for x in pair])
    pieces = pieces.withColumn("slice", F.pmod("mix", F.element_at(parts, F.col("size"))).cast("int")).drop("mix")
    counts = pieces.groupBy("size", "slice").count().orderBy("size", "slice").collect()
    before, pieces_of = {}, {}
    for size, part, count in counts:
        before[size, part] = pieces_of.get(size, 0)
        pieces_of[size] = pieces_of.get(size, 0) + count
    # For each length: pieces in a bundle, the class of the bundle, and bundles of other lengths before it there.
    bundles, demand = {}, {}
    for size, count in pieces_of.items():
        tied = bundle(size, length, step)
        whole = -(-tied * size // step)
        bundles[size] = tied, whole, demand.get(whole, 0)
        demand[whole] = demand.get(whole, 0) - (-count // tied)
    sizes = np.array(sorted(demand), np.int64)
    patterns = cutting_patterns(np.array([demand[s] for s in sizes]), sizes, length // step)
    # For each class: the first rank that a pattern takes, its bundles per sequence, its first sequence.
    dealt = {int(s): [] for s in sizes}
    ranks, sequences = np.zeros(len(sizes), np.int64), 0
    for column, times in patterns:
        for k in np.flatnonzero(column):
            dealt[int(sizes[k])].append((int(ranks[k]), int(column[k]), sequences))
            ranks[k] += times * column[k]
        sequences += times
    tables = {size: np.array(rows, np.int64).T for size, rows in dealt.items()}

    def place(batches):
        for batch in batches:
            size, part, rank = (batch.column(c).to_numpy() for c in ("size", "slice", "rank"))
            rank = rank - 1 + np.array([before[x] for x in zip(size.tolist(), part.tolist())], np.int64)
            sequence = np.empty(len(rank), np.int64)
            for one in np.unique(size):
                own = size == one
                tied, whole, earlier = bundles[int(one)]
                first, each, base = tables[whole]
                place = earlier + rank[own] // tied
                row = np.searchsorted(first, place, side="right") - 1
                sequence[own] = base[row] + (place - first[row]) // each[row]
            kept = batch.drop_columns(["size", "slice", "rank"])
            yield kept.append_column("sequence_id", pa.array(sequence))

    order = ["doc_id", "start", "ids_crc32"]
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("size", "slice").orderBy(*order)))
    columns = [c for c in pieces.columns if c not in ("size", "slice")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    placed = ranked.mapInArrow(place, schema + ", sequence_id long")
    earlier = (Window.partitionBy("sequence_id").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def packed_corpus(spark, base_dir: str) -> DataFrame:
    """The ``documents`` table in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)

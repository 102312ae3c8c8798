"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the model learns a short vector per term; the
product of two vectors is the weight of their meeting in one text, such as an
insult with the mention of a group, which a sum of single weights cannot hold.
"""

from __future__ import annotations

from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.llm.words import word_hashes
from tunekeep.operators.staging import staged

# ASCII except letters, digits and the apostrophe separates terms.
TERM_BREAKS = np.array([b < 128 and not (chr(b).isalnum() or chr(b) == "'") for b in range(256)])
# Every term has its place among this many slots, of which each has a weight and a vector.
TERM_BITS = 18
SLOTS = 1 << TERM_BITS
FACTORS = 4
# Labelled documents that the weights are fitted on, about as many at most.
MOST_EXAMPLES = 20_000
# Texts in a step of the fit, and steps.
STEP = 256
STEPS = 800
RATE = 0.3
# What a term is worth that is as common in toxic texts as in others; it may tell together with another.
NEUTRAL = 0.1


# Bits that tell which documents may have a label, 64 to a row: at most about 10 MB, however many labels there are.
PLACES = 1 << 24


class Model(NamedTuple):
    """``bias``, and for each slot its ``worth`` in a text, its weight and its vector (``slots``)."""
    bias: float
    worth: np.ndarray
    slots: np.ndarray


def text_terms(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the distinct hashed ``terms`` of each whole text; none for a null or empty one."""
    def hashed(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            terms = [np.unique((word_hashes(text.as_py() or b"", TERM_BREAKS) >> np.uint64(64 - TERM_BITS))
                               .astype(np.int32)) for text in texts]
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *terms])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["doc_id", "terms"])

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(hashed, "doc_id long, terms array<int>"))


def text_sums(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive ``rows``, of which each text has as many as its size; 0 for none."""
    out = np.zeros((len(sizes), *rows.shape[1:]), rows.dtype)
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(rows, (np.cumsum(sizes) - sizes)[full])
    return out


def text_values(worth: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The worth of each term in its text, so that the values of every text have length 1."""
    return worth / np.sqrt(text_sums(worth * worth, sizes) + 1e-12).repeat(sizes)


def logits(bias: float, slots: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of texts whose terms have these ``slots`` and ``values``, and the sums of their vectors."""
    pulls = slots * values[:, None]
    sums = text_sums(pulls, sizes)
    own = text_sums((pulls[:, 1:] ** 2).sum(axis=1), sizes)
    return bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - own), sums


def fit(share: float, worth: np.ndarray, ends: np.ndarray, terms: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit to examples in small steps, with rates that fall for each slot as it is moved (Adagrad).

    Example ``k`` has ``terms[ends[k]:ends[k + 1]]``.  A step moves only the slots
    of its own texts.
    """
    slots = np.random.default_rng(0).standard_normal((SLOTS, FACTORS + 1), np.float32) * np.float32(0.05)
    slots[:, 0] = 0
    moved = np.full((SLOTS, FACTORS + 1), 1e-4, np.float32)
    bias, bias_moved = np.log(share / (1 - share)), 1e-4
    starts = range(0, len(toxic), STEP)
    for at in islice(cycle(starts), STEPS if len(toxic) else 0):
        bounds = ends[at:at + STEP + 1]
        sizes, index = np.diff(bounds), terms[bounds[0]:bounds[-1]]
        values, own = text_values(worth[index], sizes), slots[index]
        raw, sums = logits(bias, own, values, sizes)
        error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[at:at + STEP]) / len(sizes)).astype(np.float32)
        slope = sums.repeat(sizes, axis=0) - own * values[:, None]
        slope[:, 0] = 1
        slope *= (error.repeat(sizes) * values)[:, None]
        order = np.argsort(index, kind="stable")
        ordered = index[order]
        first = np.flatnonzero(np.concatenate([ordered[:1] >= 0, ordered[1:] != ordered[:-1]]))
        if len(first):
            met, slope = ordered[first], np.add.reduceat(slope[order], first)
            moved[met] += slope ** 2
            slots[met] -= RATE * slope / np.sqrt(moved[met])
        bias_moved += error.sum() ** 2
        bias -= RATE * error.sum() / np.sqrt(bias_moved)
    return Model(float(bias), worth, slots)


def maybe_labelled(terms: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``terms`` whose document may be in ``labels``: all that are, and few others while labels are fewer than ``PLACES``.

    Ids are compared by a hash against a small table that every task gets, so
    the terms of most documents without a label need not be shuffled to find that out.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    word, bit = F.floor(place / 64).alias("word"), (place % 64).cast("int")
    marks = labels.select(word, bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return (terms.withColumns({"word": word, "bit": bit}).join(F.broadcast(marks), "word")
            .filter(F.getbit("bits", F.col("bit")) == 1).select(terms.columns))


def train(terms: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of documents in ``terms``.

    How much a term is worth follows from all labelled documents: by how many
    standard errors its share of toxic ones differs from the overall share,
    squared.  Weights and vectors of all terms are fitted on a uniform sample of
    about ``MOST_EXAMPLES`` if there are more.  Labels that are null or belong to no document are
    ignored.  Without labels, every score is about one half.
    """
    labels = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter("toxic in (0, 1)")
              .dropDuplicates(["doc_id"]))
    known = staged(maybe_labelled(terms, labels).join(labels, "doc_id"), "labelled")
    count, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (count + 1)
    seen = known.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("bad")).toArrow()
    term, n, bad = (seen.column(name).to_numpy() for name in ("term", "n", "bad"))
    worth = np.full(SLOTS, NEUTRAL, np.float32)
    worth[term] += (bad - n * share) ** 2 / (n * share * (1 - share) + 1)
    # Picked and ordered by a hash of the id, so no task has to gather the sample.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**31))
    examples = (known.select("toxic", "terms", place.alias("place"))
                .filter(F.col("place") < int(2**31 * min(1, MOST_EXAMPLES / max(count, 1)))).toArrow().sort_by("place"))
    lists = examples.column("terms")
    sizes = np.concatenate([np.empty(0, np.int64), *(np.diff(chunk.offsets.to_numpy()) for chunk in lists.chunks)])
    flat = np.concatenate([np.empty(0, np.int32), *(chunk.flatten().to_numpy() for chunk in lists.chunks)])
    return fit(share, worth, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), flat, examples.column("toxic").to_numpy())


def toxicity_scores(terms: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of ``terms``."""
    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                lists = part.column("terms")
                index, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
                raw = logits(model.bias, model.slots[index], text_values(model.worth[index], sizes), sizes)[0].astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))],
                                                 names=["doc_id", "score"])

    return terms.select("doc_id", "terms").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark, base_dir: str) -> DataFrame:
    """Scores of the ``documents`` table; one in five documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    terms = staged(text_terms(spark.read.parquet(f"{base_dir}/documents.parquet")), "terms")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(~held_out)
    return toxicity_scores(terms, train(terms, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

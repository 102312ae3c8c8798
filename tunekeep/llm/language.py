"""Language of texts, from the text itself and from what surrounds it.

Four pieces of evidence add up as log probabilities: letter trigrams of the
text, the language that its markup declares, the suffix of its address, and
the languages usual on its host.  Every table behind them is counted over the
whole input: trigrams by declared language, declarations by the language that
the text shows, and languages by host.  A host with few texts leans on its
suffix, and a suffix with few texts on the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunekeep.llm.words import LOWER
from tunekeep.operators.staging import staged

SLOTS = 1 << 15
# A language is modelled if so many texts declare it, or this share of a small corpus.
LEAST_TEXTS = 100
LEAST_SHARE = 0.001
# Languages whose counts a task or the driver holds at once.
HELD = 256
# Trigrams of one text are not independent: count them as this many at most.
EVIDENCE = 12.0
# Texts of its own that outweigh what a host takes over from its suffix.
HOST_STRENGTH = 20.0
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
BLOCK = 1 << 20


def trigrams(text: bytes) -> np.ndarray:
    """Counts of hashed three-byte runs, where anything but letters counts as one blank."""
    counts = np.zeros(SLOTS, np.int64)
    # With a blank on either side, even a single letter is a run.
    text = b" " + text + b" "
    for at in range(0, len(text) - 2, BLOCK):
        data = LOWER[np.frombuffer(text[at:at + BLOCK + 2], np.uint8)]
        data = np.where(LETTERS[data], data, 32).astype(np.uint32)
        runs = data[:-2] * np.uint32(65_536) + data[1:-1] * np.uint32(256) + data[2:]
        # Runs around a blank span two words or none.
        runs = runs[data[1:-1] != 32]
        counts += np.bincount((runs * np.uint32(2_654_435_761)) >> np.uint32(17), minlength=SLOTS)
    return counts


def text_models(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram slot (rows) in each of them (columns).

    ``texts`` has ``text`` and ``declared``.  Every language with enough texts is
    modelled; each takes ``SLOTS`` four-byte numbers on the driver.
    """
    declared = staged(texts.filter("declared is not null").groupBy("declared").count(), "declared")
    total = declared.agg(F.sum("count")).first()[0] or 0
    names = sorted(row[0] for row in declared.filter(F.col("count") >= min(LEAST_TEXTS, LEAST_SHARE * total)).collect())
    place = {name: k for k, name in enumerate(names)}

    def count(batches):
        sums = {}

        def counted():
            for language, own in sums.items():
                slot = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slot), language), pa.int32()), pa.array(slot, pa.int32()), pa.array(own[slot])],
                    names=["language", "slot", "n"])
            sums.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for text, name in zip(texts, batch.column("declared").to_pylist()):
                if name in place:
                    if place[name] not in sums:
                        if len(sums) == HELD:
                            yield from counted()
                        sums[place[name]] = np.zeros(SLOTS, np.int64)
                    sums[place[name]] += trigrams(text.as_py() or b"")
        yield from counted()

    model = np.empty((SLOTS, len(names)), np.float32)
    counts = staged(texts.select("text", "declared").mapInArrow(count, "language int, slot int, n long")
                    .groupBy("language", "slot").agg(F.sum("n").alias("n")), "trigrams")
    for first in range(0, len(names), HELD):
        own = counts.filter(F.col("language").between(first, first + HELD - 1)).toArrow()
        sums = np.full((SLOTS, min(HELD, len(names) - first)), 0.5)
        sums[own.column("slot").to_numpy(), own.column("language").to_numpy() - first] += own.column("n").to_numpy()
        model[:, first:first + HELD] = np.log(sums / sums.sum(axis=0))
    return names, model


def tallies(known: DataFrame, key: str) -> DataFrame:
    """For each ``key``, how many texts show each language (``tally``) and any (``total``)."""
    return (known.filter(F.col(key).isNotNull()).groupBy(key, "best").count().groupBy(key)
            .agg(F.map_from_entries(F.collect_list(F.struct("best", "count"))).alias("tally"),
                 F.sum("count").alias("total")))


def shares(base) -> Column:
    """Share of each language in a tally, drawn towards the shares in ``base``."""
    return F.transform(base, lambda usual, k: (F.coalesce(F.try_element_at("tally", k), F.lit(0)) + HOST_STRENGTH * usual)
                       / (F.col("total") + HOST_STRENGTH))


def identify_languages(texts: DataFrame) -> DataFrame:
    """The ``language`` of each text and its ``probability``.

    ``texts`` has ``id``, ``text``, ``declared``, ``host`` and ``suffix``, any of
    which may be null; a null leaves its evidence out.  Other columns are
    ignored, and repeated rows are judged each.  ``text_language`` is what the
    text alone says.  Without letters in the text, or if they fit no language
    better than chance, all three are null; but where the declared language has
    too few texts for a model, a text with letters that fit no other keeps it as
    its ``language``.
    """
    texts = texts.select("id", "text", F.lower("declared").alias("declared"), "host", "suffix")
    names, model = text_models(texts)

    def judge(batches):
        for batch in batches:
            scores, best, letters = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                counts = trigrams(text.as_py() or b"")
                seen = np.flatnonzero(counts)
                total = counts.sum()
                means = counts[seen] @ model[seen] / max(total, 1)
                fits = total > 0 and len(names) > 0 and means.max() > -np.log(SLOTS)
                scores.append(means * min(total, EVIDENCE) if fits else None)
                best.append(int(means.argmax()) if fits else None)
                letters.append(bool(total))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("id", "declared", "host", "suffix")]
                + [pa.array(letters), pa.array(best, pa.int32()), pa.array(scores, pa.list_(pa.float64()))],
                names=["id", "declared", "host", "suffix", "letters", "best", "scores"])

    judged = staged(texts.mapInArrow(judge, "id long, declared string, host string, suffix string, "
                                            "letters boolean, best int, scores array<double>"), "judged")
    known = judged.filter("best is not null")
    overall = np.ones(len(names))
    for best, count in known.groupBy("best").count().collect():
        overall[best] += count
    label = F.lit(names) if names else F.array().cast("array<string>")
    usual = F.lit((overall / overall.sum()).tolist()) if names else F.array().cast("array<double>")
    # How often texts of each language declare what this one declares.
    claims = tallies(known, "declared").select("declared", F.transform(
        F.lit(overall.tolist()) if names else usual,
        lambda n, k: F.log((F.coalesce(F.try_element_at("tally", k), F.lit(0)) + 0.5) / (n + 0.5))).alias("claim"))
    suffixes = staged(tallies(known, "suffix").select("suffix", shares(usual).alias("near")), "suffixes")
    # A host may lie under several suffixes; the usual one stands for it.
    hosts = (tallies(known, "host").join(known.filter("host is not null").groupBy("host").agg(
        F.mode("suffix", True).alias("suffix")), "host").join(suffixes, "suffix", "left")
        .select("host", shares(F.coalesce("near", usual)).alias("home")))
    fused = (judged.join(staged(claims, "claims"), "declared", "left").join(suffixes, "suffix", "left")
             .join(staged(hosts, "hosts"), "host", "left").withColumn("home", F.coalesce("home", "near", usual)))
    sums = F.transform("scores", lambda score, k: score + F.coalesce(F.get("claim", k), F.lit(0.0)) + F.log(F.get("home", k)))
    top = F.array_max("sums")
    alone = F.col("letters") & ~F.array_contains(label, F.col("declared"))
    return fused.withColumn("sums", sums).select(
        "id", F.when(F.col("best").isNotNull(), F.get(label, F.array_position("sums", top).cast("int") - 1))
        .when(alone, F.col("declared")).alias("language"),
        (1 / F.aggregate("sums", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"),
        F.get(label, F.col("best")).alias("text_language"))


def page_languages(spark, base_dir: str) -> DataFrame:
    """Languages of the ``pages`` table, from visible text, markup and address."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1)
    return identify_languages(pages.select(
        F.col("page_id").alias("id"), visible.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        host.alias("host"), F.nullif(F.regexp_extract(host, r"\.([a-z][\w-]*)$", 1), F.lit("")).alias("suffix"),
    )).withColumnRenamed("id", "page_id")

import os
import random
import subprocess
import sys
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import tunekeep
from tunekeep.llm.packing import pack_documents
from tunekeep.llm.piece_encoding import PieceEncoder, Vocabulary, decode_pieces, encode_pieces, model_bytes
from tunekeep.llm.token_counts import context_limits, length_histogram
from tunekeep.llm.word_tokens import tokenizer_file

SCHEMA = "doc_id long, text string, ids string, length int, slice int"
ODD = [None, "", " ", "  a", "a  b   c    ", "\n\n x\n", "▁x ▁", "<s></s><unk> <0x41>", "日本語 テキスト 😀👩‍👩‍👧",
       "a\tb\r\n", "\x00\x01", "a" * 50, "'''' \"\"", "é é", "don't 1234567890 x=1;", "⁇", "x" * 3000 + " y" * 4000]


def made_up_texts(count):
    draw = random.Random(2)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(1, 9))) for _ in range(500)]
    return ODD + [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(count)]


def table(spark, texts):
    return spark.createDataFrame([(k, text, "x", 1, 2) for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


def library_ids(tokenizer, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_str(tokenizer).encode
    return [encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("length", [256, 301])
def test_packing_places_every_token_once(spark, tokenizer, length):
    texts = made_up_texts(800)
    docs = table(spark, texts)
    docs = docs.unionByName(docs.limit(5))
    ids = [x + [2] for x in library_ids(tokenizer, texts)]
    pieces = pack_documents(docs, tokenizer, end_id=2, length=length, keep_ids=True).collect()
    seen, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id][p.start:p.start + p.length]
        assert p.ids == own and p.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
        seen[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert seen == {k: len(x) * (2 if k < 5 else 1) for k, x in enumerate(ids)}
    for parts in sequences.values():
        at = 0
        for offset, own in sorted(parts):
            assert offset == at
            at += own
        assert at <= length
    assert sum(seen.values()) >= 0.97 * length * len(sequences)


@pytest.mark.parametrize("words", [[15], [1, 2, 7, 15, 40, 90, 260, 700]])
def test_short_texts_fill_their_sequences(spark, tokenizer, words):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("the "), F.element_at(
        F.array(*map(F.lit, words)), (F.col("id") % len(words) + 1).cast("int"))).alias("text"))
    packed = pack_documents(docs, tokenizer, end_id=2)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("own"), F.max(F.col("offset") + F.col("length")).alias("end"))
    n, tokens, longest, gaps = sequences.agg(F.count("*"), F.sum("own"), F.max("own"), F.sum(F.col("end") - F.col("own"))).first()
    assert longest <= 4096 and gaps == 0
    assert tokens >= 0.97 * 4096 * n


def test_packing_of_an_empty_table(spark, tokenizer):
    assert pack_documents(table(spark, []), tokenizer, end_id=2).count() == 0


def test_token_counts_equal_brute_force(spark, tokenizer):
    texts = made_up_texts(300)
    lengths = np.array([len(x) for x in library_ids(tokenizer, texts)])
    rows = context_limits(length_histogram(table(spark, texts), tokenizer)).collect()
    assert {r.length for r in rows} == set(lengths.tolist())
    for r in rows:
        longer = lengths[lengths > r.length]
        assert (r.documents, r.documents_longer, r.tokens_longer) == ((lengths == r.length).sum(), len(longer), longer.sum())
        assert r.truncated_tokens == np.minimum(lengths, r.length).sum()
        assert abs(r["quantile"] - (lengths <= r.length).mean()) < 1e-12
    assert context_limits(length_histogram(table(spark, []), tokenizer)).count() == 0


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = model_bytes("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    texts = made_up_texts(300)
    want = [library.encode(text or "", add_eos=True) for text in texts]
    encoded = encode_pieces(table(spark, texts), model, with_decoded=True)
    got = {r.doc_id: (r.ids, r.decoded) for r in encoded.collect()}
    assert got == {k: (ids, library.decode(ids)) for k, ids in enumerate(want)}
    again = {r.doc_id: r.decoded for r in decode_pieces(encoded, model).collect()}
    assert again == {k: decoded for k, (_, decoded) in got.items()}
    assert encode_pieces(table(spark, []), model).count() == 0


def test_pieces_joined_at_random_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    model = model_bytes("piece_bpe_32k.model")
    library, encoder, draw = SentencePieceProcessor(model_proto=model), PieceEncoder(Vocabulary(model)), random.Random(3)
    pieces = sorted(encoder.vocabulary.ids)
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 6))).replace("▁", " ") for _ in range(5000)]
    assert [np.frombuffer(encoder.encode(text), np.int32).tolist() for text in texts] == library.encode(texts, add_eos=True)


def test_pieces_of_long_texts_with_runs_of_blanks():
    from sentencepiece import SentencePieceProcessor

    model = model_bytes("piece_bpe_32k.model")
    library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(Vocabulary(model))
    for run in (" " * 9, "\u2581 " * 3, " \u2581  "):
        for before in (999_990, 999_996, 1_000_000):
            text = "word " * (before // 5) + "x" * (before % 5) + run + "y  z " * 300_000
            assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text, add_eos=True)


def test_pieces_of_a_long_text_without_blanks():
    from sentencepiece import SentencePieceProcessor

    model = model_bytes("piece_bpe_32k.model")
    library, encoder, draw = SentencePieceProcessor(model_proto=model), PieceEncoder(Vocabulary(model)), random.Random(8)
    text = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=1_000_000))
    start = time.monotonic()
    ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
    assert time.monotonic() - start < 30
    assert ids == library.encode(text, add_eos=True)


def test_encoders_need_no_package_on_executors(tmp_path):
    """Only the main process can import the package; its workers start elsewhere without a path to it."""
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(tunekeep.__file__))!r})
from pyspark.sql import SparkSession
from tunekeep.llm.piece_encoding import encode_pieces, model_bytes
from tunekeep.llm.token_counts import length_histogram
from tunekeep.llm.word_tokens import tokenizer_file
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
assert encode_pieces(docs, model_bytes("piece_bpe_32k.model")).count() == 1
assert length_histogram(docs, tokenizer_file("word_bpe_49k.json")).count() == 1
"""
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True, timeout=180)

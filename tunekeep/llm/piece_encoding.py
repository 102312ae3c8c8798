"""Exact byte-pair encoding with a SentencePiece vocabulary, by backtracking instead of merging.

All vocabulary pieces in a word come from one pass of an Aho-Corasick
automaton.  The longest piece at each position is tried first; it may follow
the previous piece only if merging the text of both gives these two pieces
again.  Positions from which no encoding succeeds are kept in a bit field, so
each is left at most once.  Words recur, so a task encodes each one once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.llm.word_tokens import CHUNK, REMEMBERED, kept_by_process, pieces_of

BLANK = "▁"


def model_bytes(name: str, folder: str | None = None) -> bytes:
    """A SentencePiece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Vocabulary:
    """Pieces, ranks and byte ids of a BPE model that keeps text as it is and falls back to bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        lib = SentencePieceProcessor(model_proto=model)
        every = range(lib.get_piece_size())
        self.end_id = lib.eos_id()
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # What each id decodes to; control ids decode to nothing.
        self.bytes_of = [b"" if lib.is_control(i) else lib.id_to_piece(i).replace(BLANK, " ").encode() for i in every]
        self.bytes_of[lib.unk_id()] = " ⁇ ".encode()
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])
        self.ids = {lib.id_to_piece(i): i for i in every
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.rank = {piece: -lib.get_score(i) for piece, i in self.ids.items()}


class Known(dict):
    """What ``make`` returned for each key asked for so far."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class PieceEncoder:
    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.found = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.found.add_word(piece, piece)
        self.found.make_automaton()
        self.known = Known(self.word)
        self.code = {piece: array("i", [i]).tobytes() for piece, i in vocabulary.ids.items()}
        self.letters = {piece for piece in vocabulary.ids if len(piece) == 1}
        self.longest = max(map(len, vocabulary.ids))
        # For each start of a piece, the longest piece that is a shorter start of it.
        self.shorter = Known(lambda start: next((start[:n] for n in range(len(start) - 1, 0, -1)
                                                 if start[:n] in vocabulary.ids), ""))
        # For each two pieces, whether the second may follow the first.
        self.fits = Known(lambda pair: self.stays_apart(*pair))
        self.joined: dict[str, tuple[str, ...]] = {}
        # No piece continues after a word into the next blank, nor over a line end.
        line_ends = "" if any("\n" in piece for piece in vocabulary.ids) else "\n"
        self.words = re.compile(f"{BLANK}*[^{BLANK}{line_ends}]+|{BLANK}+" + "|\n" * bool(line_ends))
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in vocabulary.ids):
            self.words = re.compile("(?s).+")

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, lowest rank and leftmost first, until no two form a piece."""
        parts, rank = list(text), self.vocabulary.rank
        while len(parts) > 1:
            least, at = min((rank.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if least == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, piece: str) -> tuple[str, str]:
        """The two parts that the last merge of a piece joins."""
        known = self.joined.get(piece)
        if known is None:
            rank = self.vocabulary.rank
            own = rank.pop(piece)
            known = self.joined[piece] = tuple(self.merged(piece))
            rank[piece] = own
        return known

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of both pieces gives these two again.

        Undoes their merges, latest first, and asks at each step whether the
        two parts at the border would have merged before.
        """
        rank, limit = self.vocabulary.rank, np.inf
        while True:
            if rank.get(left + right, np.inf) < limit:
                return False
            one = rank[left] if len(left) > 1 else -1
            two = rank[right] if len(right) > 1 else -1
            if one > two:
                limit, left = one, self.halves(left)[-1]
            elif two >= 0:
                # At equal rank the merge further left comes first.
                limit, right = two + 0.5, self.halves(right)[0]
            else:
                return True

    def first(self, text: str) -> str:
        """The longest piece that ``text`` starts with."""
        start = text[:self.found.longest_prefix(text)]
        return start if start in self.vocabulary.ids else self.shorter[start]

    def run(self, text: str) -> list[str]:
        """Encode text of characters that are all pieces themselves."""
        longest = [piece for _, piece in self.found.iter_long(text)]
        fits = self.fits
        if all(map(fits.__getitem__, zip(longest, longest[1:]))) and "".join(longest) == text:
            return longest
        chosen, shorter, failed, at, count = [], self.shorter, bytearray(len(text) + 1), 0, len(text)
        piece = self.first(text)
        while at < count:
            # The longest piece here that may follow and leaves a position not yet given up.
            while piece and (failed[at + len(piece)] or chosen and not fits[chosen[-1], piece]):
                piece = shorter[piece]
            if piece:
                chosen.append(piece)
                at += len(piece)
                piece = self.first(text[at:at + self.longest])
            else:
                failed[at] = 1
                last = chosen.pop()
                piece = shorter[last]
                at -= len(last)
        return chosen

    def word(self, text: str) -> bytes:
        code = self.code
        if self.letters.issuperset(text):
            return b"".join(map(code.__getitem__, self.run(text)))
        return b"".join(b"".join(map(code.__getitem__, self.run("".join(part)))) if known
                        else array("i", map(self.vocabulary.byte_ids.__getitem__, "".join(part).encode())).tobytes()
                        for known, part in groupby(text, self.letters.__contains__))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text with the end id, as native 32-bit integers."""
        out = []
        for place, part in enumerate(pieces_of(text) if text else ()):
            # A blank stands before the text and for each space.
            words = self.words.findall(BLANK + part.replace(" ", BLANK))
            for cache in (self.known, self.fits):
                if len(cache) > REMEMBERED:
                    cache.clear()
            out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out) + array("i", [self.vocabulary.end_id]).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model; later tasks of a Python process go on with the words it has learnt."""
    return kept_by_process("piece encoder", model, lambda: PieceEncoder(Vocabulary(model)))


def encode_pieces(docs: DataFrame, model: bytes, text_column: str = "text", id_column: str = "doc_id",
                  with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of each whole text, closed by the end id.

    ``with_decoded`` adds the ``decoded`` text of these ids, to check a round
    trip in one pass.  A null or empty text has the end id only.  Repeated rows
    are encoded each; other columns are ignored.
    """
    def encode(batches):
        encoder = piece_encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                out = pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)],
                                                 names=["doc_id", "ids"])
                if with_decoded:
                    texts = [encoder.decode(memoryview(x).cast("i")) for x in ids]
                    out = out.append_column("decoded", pa.array(texts, pa.string()))
                yield out

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column))
            .mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * with_decoded))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add the ``decoded`` text to rows of ``doc_id`` and ``ids``; null ids decode to an empty text."""
    def decode(batches):
        encoder = piece_encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [encoder.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark, base_dir: str) -> DataFrame:
    """Digests of the encoded and decoded texts of the ``documents`` table."""
    model = model_bytes("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return encode_pieces(docs, model, with_decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

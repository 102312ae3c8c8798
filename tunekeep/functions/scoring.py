"""Scores and match keys used to rank candidate datasources."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunekeep.functions import jsondoc


def format_priority(format_id: Column, preferred: tuple[str, ...]) -> Column:
    """10, 9, 8 for the preferred formats; 7 for any other non-empty id; 6 otherwise."""
    expr = None
    for score, fid in zip((10, 9, 8), preferred):
        expr = (F.when(format_id == fid, F.lit(score)) if expr is None
                else expr.when(format_id == fid, F.lit(score)))
    return expr.when(format_id != "", F.lit(7)).otherwise(F.lit(6))


def play_count(data_source_count: Column) -> Column:
    """The ``$.all`` count of a count-log document, or NULL when unreadable."""
    return jsondoc.whole_number_at(data_source_count, "$.all")


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


# Hangul syllables decompose by arithmetic: 21 vowels times 28 endings for each
# leading consonant (The Unicode Standard, section 3.12).
HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3
LEADS = "".join(map(chr, range(0x1100, 0x1113)))
VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
ENDINGS = "".join(map(chr, range(0x11A8, 0x11C3)))


@functools.cache
def _fold_rules() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """The fold of every character but Hangul syllables, from the Unicode database.

    Each character folds to its canonical decomposition without combining
    marks, case-folded.  Returns the characters that fold to one other
    character and then those folded to nothing (combining marks), the folds of
    the former, and separately the few characters that fold to several (such as
    'ß' to 'ss').
    """
    sources, targets, marks, expansions = [], [], [], []
    for ch in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(ch) in ("Cn", "Co", "Cs") or HANGUL_FIRST <= ord(ch) <= HANGUL_LAST:
            continue
        folded = _strip_marks(ch).casefold()
        if not folded:
            marks.append(ch)
        elif len(folded) > 1:
            expansions.append((ch, folded))
        elif folded != ch:
            sources.append(ch)
            targets.append(folded)
    return "".join(sources + marks), "".join(targets), tuple(expansions)


def _letters_of_syllables(text: Column) -> Column:
    """``text`` with every Hangul syllable replaced by its letters."""
    def letters(ch: Column) -> Column:
        nth = F.ascii(ch) - HANGUL_FIRST
        parts = F.concat(F.substring(F.lit(LEADS), F.floor(nth / 588).cast("int") + 1, 1),
                         F.substring(F.lit(VOWELS), F.floor(nth % 588 / 28).cast("int") + 1, 1),
                         F.when(nth % 28 > 0, F.substring(F.lit(ENDINGS), nth % 28, 1)).otherwise(""))
        return F.when(nth.between(0, HANGUL_LAST - HANGUL_FIRST), parts).otherwise(ch)

    syllable = f"[{chr(HANGUL_FIRST)}-{chr(HANGUL_LAST)}]"
    return (F.when(text.rlike(syllable), F.array_join(F.transform(F.split(text, ""), letters), ""))
            .otherwise(text))


def fold_text(text: Column | str) -> Column:
    """Case- and accent-insensitive match key.

    Canonical decomposition with combining marks removed, then case-folded.
    Letters without a decomposition (such as 'đ') keep their identity and
    white space is kept, so a trailing blank still separates two names.  One
    ``translate`` over a table derived from the Unicode database, so the key
    is computed inside the JVM.
    """
    sources, targets, expansions = _fold_rules()
    out = F.translate(F.col(text) if isinstance(text, str) else text, sources, targets)
    for ch, folded in expansions:
        out = F.replace(out, F.lit(ch), F.lit(folded))
    return _letters_of_syllables(out)

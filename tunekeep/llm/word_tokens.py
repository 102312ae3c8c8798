"""Token ids of whole texts, encoding each distinct word once.

Suits tokenizers of the ``tokenizers`` library that drop white space and never
join text across it; ``WordEncoder`` checks this on creation and otherwise
encodes texts as they are.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Callable
from types import ModuleType
from typing import Any

# Distinct words remembered by a Python process, and characters split into words at once.
REMEMBERED = 1_200_000
CHUNK = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pieces_of(text: str, limit: int = CHUNK):
    """Cut a text into parts of about ``limit`` characters, at blanks that begin a run of them.

    Each such blank is left out.  The character U+2581 counts as a blank before it.
    """
    start = 0
    while (cut := text.find(" ", start + limit)) >= 0:
        while cut >= 0 and text[cut - 1] in " \u2581":
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


class WordEncoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        probe = ["It's", "42", "Ärger—", "x"]
        self.by_word = self._ids([" \n ".join(probe)])[0] == b"".join(self._ids(probe))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as native 32-bit integers; a null text has none."""
        if not self.by_word:
            return self._ids([text or "" for text in texts])
        out: list[bytes] = []
        held: list[tuple[list[str], bool]] = []
        size = 0
        for text in texts:
            parts = list(pieces_of(text or ""))
            for place, part in enumerate(parts):
                held.append((part.replace("\n", " ").split(" "), place == 0))
                size += len(part)
                if size > CHUNK:
                    self._flush(held, out)
                    size = 0
        self._flush(held, out)
        return out

    def _flush(self, held: list[tuple[list[str], bool]], out: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*(words for words, _ in held)).difference(self.known))
        self.known.update(zip(fresh, self._ids(fresh)))
        for words, first in held:
            ids = b"".join(map(self.known.__getitem__, words))
            if first:
                out.append(ids)
            else:
                out[-1] += ids
        held.clear()


def kept_by_process(name: str, source: Any, make: Callable[[], Any]) -> Any:
    """What was last made from the same ``source`` under this name in this Python process, or else anew.

    Functions travel to executors by value, so their module does not last from
    one task to the next; a module of its own holds what shall.
    """
    kept = sys.modules.setdefault("kept_by_process", ModuleType("kept_by_process")).__dict__
    if name not in kept or kept[name][0] != source:
        kept[name] = source, make()
    return kept[name][1]


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer; later tasks of a Python process go on with the words it has learnt."""
    return kept_by_process("word encoder", definition, lambda: WordEncoder(definition))

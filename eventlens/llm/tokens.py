"""Exact encoding with the ``tokenizers`` library, once per distinct word.

Neither supported vocabulary merges across the start of a run of white space,
so a text can be cut there and each piece encoded for itself.  Plain words go
straight to the vocabulary's merge rules and their ids are kept.  The result
equals encoding the whole text, which is also what happens to texts with
unusual white space.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np

#: A word of Latin letters, maybe first on its line or with a stop behind it.
_WORD = re.compile("(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_CONTROL = re.compile("[\x1c-\x1f]")
_KEPT_PIECES = 1_500_000


class _Unusual(Exception):
    """A piece that must not be encoded apart from its neighbours."""


def _byte_letters() -> dict[int, int]:
    """The byte-level alphabet: printable bytes stand for themselves, the
    others for the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in printable)}


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids.  As a dict it holds the ids
    of pieces: a piece stands for itself with a space before it, or with a
    line break as its first character."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.lower = self.tokenizer.normalizer is not None  # this kind also drops white space
        self.end = np.array([end_id], "<u4").tobytes()
        self.stops = {"": b"", ".": self._whole("."), ",": self._whole(",")}
        self.newline = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, letters: str) -> bytes:
        """Ids of a word, given in the byte-level alphabet."""
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():
            ids = self._word(piece.lower() if self.lower else "Ġ" + piece)
        elif found := _WORD.fullmatch(piece):
            line, word, stop = found.groups()
            if stop and not line:
                ids = self[word] + self.stops[stop]
            else:
                word = word.lower() if self.lower else word if line else " " + word
                ids = self.newline * bool(line) + self._word(word.encode().decode("latin-1").translate(self.letters)) + self.stops[stop]
        elif not piece or piece[-1].isspace() or _CONTROL.search(piece):
            raise _Unusual
        else:
            ids = self._whole(piece if piece[0] == "\n" else " " + piece)
        if len(self) >= _KEPT_PIECES:
            self.clear()
        if len(piece) <= 40:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text, then the end id."""
        if not text:
            return self.end
        first, *pieces = text.replace("\n", " \n").split(" ")
        try:
            if first[:1].isspace():
                raise _Unusual
            return self["\n" + first][len(self.newline) :] + b"".join(map(self.__getitem__, pieces)) + self.end
        except _Unusual:
            return self._whole(text) + self.end


@functools.lru_cache(2)
def encoder(path: str, end_id: int) -> Encoder:
    """The encoder of this worker process, with the words it knows so far."""
    return Encoder(path, end_id)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

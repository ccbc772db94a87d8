"""Encodes texts with a public tokenizer, one chunk between white space at a time.

No token of the supported tokenizers spans the start of a run of white space, so a
text's ids are the ids of its chunks in a row, and the ids of common chunks are
remembered. Supported are byte-level BPE tokenizers that keep white space and BPE
tokenizers that drop it, with or without lower-casing.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

from tokenizers import Tokenizer

from indimart.llm.text import Memo

#: White space and what follows up to the next white space; \\x1c-\\x1f are no white space here.
#: Plain letters and the marks behind them are chunks of their own, as tokens never span both.
CHUNK = re.compile(
    r"[^\S\x1c-\x1f]*[A-Za-zß-öø-ÿ]++(?![^\s!-&(-/:-@\[-`{-~])"
    r"|[!-&(-/:-@\[-`{-~]++(?![\S\x1c-\x1f])"
    r"|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+"
)
#: Letters that no tokenizer rewrites, and such letters before plain punctuation.
PLAIN = re.compile(r" ?[A-Za-zß-öø-ÿ]+")
BEFORE_MARKS = re.compile(r"(\s*[A-Za-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level BPE writes each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Turns UTF-8 texts into token ids, as the bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.drops_space = not self._ids(" ")
        self.lowers = self._ids("A") == self._ids("a")
        self.letters = _byte_letters()
        self.split_word = self.tokenizer.model.tokenize
        self.memo = Memo(self._chunk)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _chunk(self, chunk: str | bytes) -> bytes:
        text = chunk if isinstance(chunk, str) else chunk.decode()
        if PLAIN.fullmatch(text):
            if text.isascii():
                word = text.replace(" ", self.letters[32])
            else:
                word = text.encode().decode("latin-1").translate(self.letters)
            return array("I", [x.id for x in self.split_word(word)]).tobytes()
        if parts := BEFORE_MARKS.fullmatch(text):
            return b"".join(self.memo[x if isinstance(chunk, str) else x.encode()] for x in parts.groups())
        return self._ids(text)

    def encode(self, text: bytes) -> bytes:
        if self.drops_space:
            chunks = (text.lower() if self.lowers else text).split()
        else:
            chunks = CHUNK.findall(text.decode())
        return b"".join(map(self.memo.__getitem__, chunks))


@cache
def encoder(definition: str) -> Encoder:
    """The process's encoder for a tokenizer definition."""
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file; it travels with the job, so only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()

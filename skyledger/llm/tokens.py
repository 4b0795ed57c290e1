"""Token ids of whole texts, fast for texts that repeat their words.

A byte-pair tokenizer that drops white space encodes the parts between spaces
independently, so each process encodes a part once and remembers it.
"""

from __future__ import annotations

import re
import sys
from array import array

from tokenizers import Tokenizer

#: Words of plain Latin letters: they are one word to the tokenizer, and no normal form changes them.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: The same with punctuation behind them, which makes a second word.
MARKED = re.compile("([a-zß-öø-ÿ]+)([.,!?;:|*&%$#-]+)")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {**{b: chr(b) for b in prints}, **{b: chr(256 + i) for i, b in enumerate(others)}}


def _packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit numbers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordEncoder:
    """Encode texts with a ``tokenizers`` file whose tokens never hold or depend on white space.

    The file must lower-case texts, as its words are looked up in lower case.
    """

    MOST_PARTS = 700_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        self.parts: dict[str, bytes] = {"": b""}
        self.letters = byte_letters()

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.tokenizer.model.tokenize(word)])

    def _learn(self, parts: set[str]) -> None:
        known, rest = self.parts, []
        for part in parts:
            if PLAIN.fullmatch(part):
                known[part] = self._word(part)
            elif match := MARKED.fullmatch(part):
                word, marks = match.groups()
                known[part] = (known.get(word) or self._word(word)) + self._word(marks)
            else:
                rest.append(part)
        for part, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[part] = _packed(found.ids)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        parts = self._lower(text).replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.parts.__getitem__, parts))
        except KeyError:
            if len(self.parts) > self.MOST_PARTS:
                self.parts = {"": b""}
            self._learn(set(parts).difference(self.parts))
            return b"".join(map(self.parts.__getitem__, parts))

    @staticmethod
    def _lower(text: str) -> str:
        """Lower case letter by letter, as tokenizers do; only the Greek sigma depends on its place otherwise."""
        return text.replace("Σ", "σ").lower()


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, one for each Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]

"""Token ids of whole texts, with each word encoded once per worker."""

from __future__ import annotations

import os
from array import array
from string import punctuation

import numpy as np

from scorekit.llm.common import texts_of

END_ID = 0              # closes every document
REMEMBERED_WORDS = 1 << 18      # about 40 MB
# How byte-level vocabularies write the bytes 128 to 255: those without a
# visible Latin-1 character as letters from U+0122 on
BYTE_LETTERS = dict(zip([*range(0x80, 0xA1), 0xAD], range(0x122, 0x144)))
_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder(dict):
    """Maps a run of characters between spaces to its ids (unsigned 32-bit
    little-endian bytes).

    The tokenizers this serves drop white space and never join text across it,
    so a text's ids are those of its words in order.  The memory is cleared when
    it holds ``REMEMBERED_WORDS``.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model     # asking for it copies it
        # letter runs may skip the steps before the model if those only spell out bytes
        self._direct = self._letters("naïveté") == self._ids("naïveté")

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a run of lower-case letters, straight from the model."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self._model.tokenize(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = word.isascii() or max(word) < "İ"       # below that letter, lower case is one letter for one
        if plain and word.isalpha():
            lower = word.lower()
            ids = self[lower] if lower != word else self._letters(word) if self._direct else self._ids(word)
        elif plain and "<" not in word and (bare := word.rstrip(punctuation))[-1:].isalpha() and bare != word:
            ids = self[bare] + self[word[len(bare):]]
        else:
            ids = self._ids(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the lower-case word vocabulary
    in the folder that TOKENIZER_DIR names.  The driver reads it and sends it
    with the tasks, so executors need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoded(texts, definition: str):
    """The ids of each text with the closing id, as bytes; null is empty.
    Words are forgotten afterwards, as a worker may have other work next."""
    key = str(hash(definition))
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    encoder, end = _ENCODERS[key], np.array([END_ID], "<u4").tobytes()
    try:
        for text in texts_of(texts):
            yield encoder.encode(text) + end
    finally:
        encoder.clear()

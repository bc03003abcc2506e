"""Word-level use of a tokenizer file of the tokenizers library, for texts that repeat their words.

The tokenizers meant here drop white space and never join characters across
it, so a text's ids are those of its space-separated words in a row.  Each
distinct word is encoded once per Python process.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words remembered by one Python process; beyond it the memory starts anew.
MEMORY = 1_000_000

# Letters with a single composed form and a single lower case.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Marks that the tokenizers' splitting keeps together and apart from letters before them.
MARKS = "!#$%&*,.:;?"

# How special tokens begin.
SPECIAL = "<|"

# Byte-level models write a byte as a character: bytes that print as Latin-1
# characters as themselves, the others in order from U+0100 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}


class WordIds(dict):
    """Ids of whole texts as 32-bit integers, looked up word by word; a word is encoded when it is first looked up."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        """Ids of one word.

        All that the tokenizer's clean-up does to a word of common Latin letters
        is to lower their case, and its splitting leaves the word whole, so it goes
        straight to the model.  A run of marks after it is a word of its own.
        """
        body = word.rstrip(MARKS)
        if not body.isalpha() or not (body.isascii() or LATIN.fullmatch(body)):
            ids = self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif len(body) < len(word):
            ids = self[body] + self[word[len(body) :]]
        elif (plain := body.lower()) != body:
            ids = self[plain]
        else:
            letters = plain if plain.isascii() else plain.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = self._bytes([t.id for t in self.model.tokenize(letters)])
        self[word] = ids
        return ids

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def ids(self, text: str) -> np.ndarray:
        if len(self) > MEMORY:
            self.clear()
        # Lower case makes fewer distinct words.  Beyond Latin-1 it can depend on a letter's place,
        # and special tokens, which the tokenizer finds before its clean-up, keep their case.
        if SPECIAL not in text and is_latin_1(text):
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)


def is_latin_1(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """The tokenizer of a file's contents, built once per Python process."""
    return WordIds(tokenizer_json)

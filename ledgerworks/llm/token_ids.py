"""Exact token ids of whole texts, encoding each distinct word only once.

Byte-pair tokenizers never merge across the words that their pre-tokenizer
cuts, so the ids of a text are the ids of its words in a row. Texts repeat
words far more often than they bring new ones, which makes a per-worker table
of words several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import json
import re
from array import array
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: Memory for the table of words in a Python worker, about.
TABLE_BYTES = 160_000_000
#: What an entry takes besides its text and ids.
ENTRY_BYTES = 200
#: A space belongs to the word after it; any other white space stands alone.
SPACED_WORDS = re.compile(r" ?\S+|\s+(?=\s\S)|\s+")
#: Python counts these as white space, Unicode and the tokenizers don't.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Punctuation that tokenizers cut off the letters before it, in one piece; an apostrophe may belong to them.
MARKS = "".join(c for c in punctuation if c != "'")
#: Below this, letters need no normalising.
LATIN_END = "\u0370"
#: How byte-level tokenizers write the bytes that are no printable character of Latin-1: as characters from U+0100 on.
UNPRINTABLE = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
BYTE_NAMES = {b: 0x100 + place for place, b in enumerate(UNPRINTABLE)}


def id_type(path: str) -> np.dtype:
    """The smallest unsigned type that holds every id of a tokenizer."""
    return np.min_scalar_type(max(Tokenizer.from_file(path).get_vocab().values()))


class TokenIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    The table has two generations. When the younger one has filled its half of
    the memory, the older one goes; words still in use move on before that.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        drops_space = '"Removed"' in json.dumps(settings["pre_tokenizer"])
        self.words = str.split if drops_space else SPACED_WORDS.findall
        self.whole = (*SEPARATORS, *(t["content"] for t in settings["added_tokens"]))
        self.merged = self.tokenizer.model.tokenize
        self.folded = str.lower if '"Lowercase"' in json.dumps(settings["normalizer"]) else str
        #: Whether the letters of a word can go to the model as they are.
        self.direct = all(self.of_letters(w) == self.encoded(w) for w in ("Word", "Straße", "ÀÑœ"))
        self.older: dict[str, bytes] = {}
        self.room = TABLE_BYTES // 2

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of_letters(self, letters: str, space: str = "") -> bytes:
        """The ids of a word of Latin letters, from the model alone: most of a tokenizer's time goes into what precedes it."""
        piece = (space + self.folded(letters)).encode().decode("latin-1").translate(BYTE_NAMES)
        return array("I", [token.id for token in self.merged(piece)]).tobytes()

    def solved(self, word: str) -> bytes:
        start = word.rstrip(MARKS)
        letters = start.removeprefix(" ")
        if not (self.direct and self.folded(letters).isalpha() and (letters.isascii() or max(letters) < LATIN_END)):
            return self.encoded(word)
        if len(start) < len(word):
            return self[start] + self[word[len(start):]]
        return self.of_letters(letters, start[:len(start) - len(letters)])

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.solved(word)
        size = ENTRY_BYTES + 4 * len(word) + len(ids)
        if size > TABLE_BYTES // 1000:
            return ids
        if size > self.room:
            self.older, self.room = dict(self), TABLE_BYTES // 2
            self.clear()
        self.room -= size
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        """The ids of a text. Texts that spell an added token are encoded as a whole, since it may span words."""
        if any(x in text for x in self.whole):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, self.words(text)))

"""Token counts at every prefix of a text, for a SentencePiece byte-pair model.

For each prefix of a word, dynamic programming finds the last token of its
encoding: the one whose predecessor is the last token of a shorter prefix and
which the tokenizer would not merge with it. The count at a prefix is then one
more than the count before that token. No token of the model spans a space
after a letter, so the counts of a text follow from those of its words, and
each distinct word is solved once per worker.

How many tokens a text has, and where it must be cut to meet a budget, are
read from the stored counts without encoding anything again.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerworks.llm.batches import map_texts, worker_table

#: Pairs of tokens kept per Python worker; the table starts anew beyond that.
PAIR_TABLE_SIZE = 500_000
#: Memory for the table of words in a Python worker, about; it starts anew beyond that.
TABLE_BYTES = 160_000_000
#: What a word takes in it, and each of its characters with the count up to there.
WORD_BYTES, CHARACTER_BYTES = 180, 12
#: Longer words aren't kept: text without spaces hardly ever repeats them.
LONGEST_KEPT = 200
#: How the model writes a space.
SPACE = "▁"
#: Punctuation, as part of a set of characters.
MARKS = r"!-/:-@\[-`{-~»“”’…–—²"
#: A word with the punctuation and spaces before it, a line feed, or spaces that end a line.
WORDS = re.compile(rf" *[{MARKS}]*[^ \n{MARKS}]+| *[{MARKS}]+|\n| +")
#: What a longer token has inside if it reaches from one of these words into the next.
WORD_ENDS = re.compile(rf"\n|[^{SPACE}]{SPACE}|[^{SPACE}{MARKS}][{MARKS}]")


class PrefixCounts(dict):
    """Maps a word to its token count at each of its prefixes, the empty one left out."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        special = {i for i in range(size)
                   if self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)}
        pieces = {self.model.id_to_piece(i) for i in range(size) if i not in special}
        #: Whether a beginning of a token is one itself.
        self.begins = {p[:n]: p[:n] in pieces for p in pieces for n in range(1, len(p) + 1)}
        spanning = "|".join(re.escape(p.replace(SPACE, " ")) for p in pieces if WORD_ENDS.search(p))
        #: The rare tokens that span words; a text that has one is solved as a whole.
        self.spanning = re.compile(spanning) if spanning else None
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.room = TABLE_BYTES

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether the tokenizer leaves these neighbours as they are; ``adjacent`` remembers it."""
        if len(self.adjacent) >= PAIR_TABLE_SIZE:
            self.adjacent.clear()
        # A line feed is no part of any longer token, so it keeps the space that the model puts first away.
        pieces = self.model.encode("\n" + (a + b).replace(SPACE, " "), out_type=str)
        apart = self.adjacent[a, b] = pieces[2:] == [a, b]
        return apart

    def __missing__(self, word: str) -> tuple[int, ...]:
        text = word.replace(" ", SPACE)
        begins, adjacent, stay_apart = self.begins, self.adjacent, self.stay_apart
        last: list[str | None] = [None]  # None: nothing, or bytes of a character that the model lacks
        counts, started = [0], []
        for end in range(1, len(text) + 1):
            started.append(end - 1)
            going, found = [], None
            for start in started:  # the places from which the text up to here begins a token, the longest first
                token = text[start:end]
                whole = begins.get(token)
                if whole is None:
                    continue
                going.append(start)
                if whole and found is None:
                    before = last[start]
                    apart = before is None or adjacent.get((before, token))
                    if apart or apart is None and stay_apart(before, token):
                        found = token
                        counts.append(counts[start] + 1)
            started = going
            last.append(found)
            if found is None:
                counts.append(counts[-1] + len(text[end - 1].encode()))
        out = tuple(counts[1:])
        if len(word) <= LONGEST_KEPT:
            self.room -= WORD_BYTES + CHARACTER_BYTES * len(word)
            if self.room < 0:
                self.clear()
                self.room = TABLE_BYTES
            self[word] = out
        return out

    def words(self, text: str) -> list[str]:
        """The words of a text as the model sees them: with a space put first, unless the text is empty."""
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")
        return [text] if self.spanning and self.spanning.search(text) else WORDS.findall(text)

    def count(self, text: str) -> int:
        return sum([self[w][-1] for w in self.words(text)])

    def at_prefixes(self, text: str) -> list[int]:
        """The token count of text[:1], text[:2] and so on."""
        out: list[int] = []
        before = 0
        for word in self.words(text):
            out += [before + n for n in self[word]]
            before = out[-1]
        return out[1:]  # the first one is of the space put first

    def fitting(self, text: str, budget: int) -> int:
        """The length of the longest prefix with at most so many tokens."""
        words = self.words(text)
        ends = list(accumulate(self[w][-1] for w in words))
        if not ends or ends[-1] <= budget:
            return len(text)
        lengths = list(accumulate(map(len, words), initial=0))
        for k in range(len(words) - 1, -1, -1):
            before = ends[k - 1] if k else 0
            if before <= budget:
                inside = [i + 1 for i, n in enumerate(self[words[k]]) if before + n <= budget]
                if inside or not k:
                    return max(0, lengths[k] + max(inside, default=0) - 1)
        return 0


def token_counts(documents: DataFrame, model: str, budget: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and how much of it a token budget holds.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    (more tokens than ``budget``) and ``fitting_chars``, the length of the
    longest prefix within the budget. A null text counts as an empty one: no
    bytes, no tokens. Repeated rows are counted each.
    """
    def counted(texts: list[str]) -> dict[str, pa.Array]:
        table = worker_table(PrefixCounts, model)
        tokens = [table.count(t) for t in texts]
        return {
            "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
            "n_tokens": pa.array(tokens, pa.int64()),
            "over_limit": pa.array([n > budget for n in tokens], pa.bool_()),
            "fitting_chars": pa.array([len(t) if n <= budget else table.fitting(t, budget)
                                       for t, n in zip(texts, tokens, strict=True)], pa.int64()),
        }

    return map_texts(documents, counted,
                     "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")

"""Finds benchmark questions in documents, also with other numbers, names or units.

Words become templates: numbers, names and units are replaced by typed
placeholders, everything else by its bare lower-case form. Windows of five
template words are hashed and joined with those of the benchmark. Names are
known by their capitals, which a copy may have lost, so a window with names
also gets a second hash in which they are plain words. Numbers and units may
take any value in a copy. A name must keep to one, as it does if somebody
restated the question; windows in which it has another one don't count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerworks.llm.batches import slices, worker_table
from ledgerworks.session import checkpointed

WINDOW_WORDS, SIMILARITY = 5, 0.8
#: Words of their own that a window needs; others would match any table of numbers.
PLAIN_WORDS = 2
#: Words that count as a unit right after a number.
UNITS = frozenset("""% $ € £ ° mm cm m km inch inches feet miles mg g kg lb pounds ml l litres liters seconds minutes
    hours days weeks months years percent degrees dollars euros cents mph kmh""".split())
#: Words that are no names when they start a sentence. Others may be, and count as names there too.
OPENERS = frozenset("""a an the this that these those there here it its they their we our you your i my what which who
    whom whose when where why how is are was were do does did can could will would should may must has have had if in on
    at by for from of to with after before during while since until as and or but so then than because although however
    each every all both some any no not yes one two three many most other another suppose assume given let find
    calculate compute solve show prove explain write choose""".split())
#: What may stand around a word without being part of its value; signs and currencies are part of it.
BEFORE, AFTER = "\"'([{<*_“”„‘’«»¿¡", "\"')]}>*_“”‘’«».,;:!?…"
#: What a word can be; the low bits of its code.
ENDS_SENTENCE, CAPITALISED, NUMBER, UNIT, OPENER = 1, 2, 4, 8, 16
KINDS = 31
WORD_TABLE_SIZE = 300_000
#: Longer words aren't kept: text without spaces would fill the memory with them.
LONGEST_KEPT = 64
#: Placeholders, in the low bits of their values.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, 3
#: Bits of the filter that windows of documents must pass before the join.
FILTER_BITS = 23


class WordCodes(dict):
    """Maps a word to a hash of its bare form, with what it can be in the low bits; zero for mere punctuation."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_TABLE_SIZE:
            self.clear()
        bare, value = "".join(filter(str.isalnum, word)), word.lower().lstrip(BEFORE).rstrip(AFTER)
        code = 0
        if bare or value in UNITS:
            kinds = (ENDS_SENTENCE * word.rstrip("\"')").endswith((".", "!", "?", ":"))
                     | CAPITALISED * (bare[:1].isupper() and bare[1:].islower())
                     | NUMBER * any(map(str.isdigit, bare)) | UNIT * (value in UNITS)
                     | OPENER * (bare.lower() in OPENERS))
            # The point in 1.5 matters, as numbers are only compared by value.
            code = xxhash.xxh64_intdigest(value if kinds & NUMBER or not bare else bare.lower()) & 0x7FFFFFFFFFFFFFE0 | kinds
        if len(word) <= LONGEST_KEPT:
            self[word] = code
        return code


def window_hashes(symbols: np.ndarray) -> np.ndarray:
    count = len(symbols) - WINDOW_WORDS + 1
    hashes = np.zeros(count, np.uint64)
    for k in range(WINDOW_WORDS):
        hashes = (hashes ^ symbols[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def in_windows(flags: np.ndarray) -> np.ndarray:
    """How many words of each window have a flag."""
    sums = np.append(0, np.cumsum(flags))
    return sums[WINDOW_WORDS:] - sums[:-WINDOW_WORDS]


@dataclass
class Windows:
    """The template windows of a text, then those with names once more with the names as plain words."""
    hashes: np.ndarray
    #: The place of each window's first word.
    at: np.ndarray
    #: Whether names are plain words in it, and whether it has too few others to be a template.
    literal: np.ndarray
    dense: np.ndarray
    #: For each word of the text its value and kind as a placeholder, or zero; once with names and once without.
    slots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, text: str) -> Windows:
        words = text.split()
        codes = np.fromiter(map(worker_table(WordCodes).__getitem__, words), np.int64, len(words))
        codes = codes[codes != 0]
        if len(codes) < WINDOW_WORDS:
            none, never = np.empty(0, np.int64), np.empty(0, bool)
            return cls(none, none, never, never, (none, none))
        number = codes & NUMBER > 0
        unit = (codes & UNIT > 0) & np.append(False, number[:-1]) & ~number
        value = number | unit
        opener = (codes & OPENER > 0) & np.append(True, codes[:-1] & ENDS_SENTENCE > 0)
        name = (codes & CAPITALISED > 0) & ~opener & ~value
        values, kind = codes & ~KINDS, NUMBER_SLOT * number + UNIT_SLOT * unit
        plain = np.where(value, kind, values).astype(np.uint64)
        names, others = in_windows(name), WINDOW_WORDS - in_windows(value)
        template = np.flatnonzero(others - names >= PLAIN_WORDS)
        literal = np.flatnonzero((names > 0) & (others >= PLAIN_WORDS))
        return cls(np.append(window_hashes(np.where(name, np.uint64(NAME_SLOT), plain))[template],
                             window_hashes(plain)[literal]),
                   np.append(template, literal), np.arange(len(template) + len(literal)) >= len(template),
                   np.append(np.zeros(len(template), bool), (others - names < PLAIN_WORDS)[literal]),
                   (np.where(value | name, values | kind + NAME_SLOT * name, 0), np.where(value, values | kind, 0)))

    def slots_of(self, k: int) -> list[int]:
        """The placeholders of a window, in order."""
        own = self.slots[int(self.literal[k])][self.at[k]:self.at[k] + WINDOW_WORDS]
        return own[own != 0].tolist()


def template_windows(texts: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, ``at``, ``hash``, ``dense`` and ``slots`` (hashed values of placeholders) of the windows of ``text``.

    ``wanted`` is a bit map over the low bits of hashes; other windows are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, starts, found, dense, slots = [], [], [], [], []
                for row, text in enumerate(pc.fill_null(part["text"], "").to_pylist()):
                    own = Windows.of(text)
                    passed = np.arange(len(own.hashes))
                    if wanted is not None:
                        low = own.hashes & ((1 << FILTER_BITS) - 1)
                        passed = np.flatnonzero(wanted[low >> 3] >> (low & 7) & 1)
                    rows += [row] * len(passed)
                    starts += own.at[passed].tolist()
                    found.append(own.hashes[passed])
                    dense += own.dense[passed].tolist()
                    slots += map(own.slots_of, passed.tolist())
                yield pa.RecordBatch.from_pydict({
                    key: part[key].take(pa.array(rows, pa.int64())), "at": pa.array(starts, pa.int64()),
                    "hash": pa.array(np.concatenate(found) if found else [], pa.int64()),
                    "dense": pa.array(dense, pa.bool_()), "slots": pa.array(slots, pa.list_(pa.int64()))})

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, F.col("text").cast("string")).mapInArrow(
        run, f"{key} {kind}, at long, hash long, dense boolean, slots array<long>")


def bit_map(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size, 2^23 bits, that all these hashes pass and few others."""
    low = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    parts = (hashes.groupBy(F.bitmap_bucket_number(low).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits")).collect())
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part, bits in parts:
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def consistent(windows: list[Row]) -> list[Row]:
    """The places of those windows of a copy in which every name has the value that it has most often there."""
    votes = defaultdict(Counter)
    named = [(w, [(i, d) for i, d in zip(w.item_slots, w.slots, strict=True) if i & KINDS == NAME_SLOT]) for w in windows]
    for _, names in named:
        for item, document in names:
            votes[item][document] += 1
    usual = {item: max(found, key=lambda d: (found[d], d)) for item, found in votes.items()}
    return [w.place for w, names in named if all(usual[i] == d for i, d in names)]


def marked(documents: DataFrame) -> DataFrame:
    """``text`` with a ``document`` to tell rows apart by, whatever their ids; rows with the same id and text are alike."""
    return documents.select(F.struct("doc_id", F.xxhash64("text").alias("mark")).alias("document"), "text")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``item_id`` of documents that hold a benchmark item, or the same question with other values.

    ``share`` is the part of the item's windows that the document has, at
    least ``similarity``; ``verbatim`` says that all values are the same too,
    whatever their case and the punctuation around them.
    Windows with hardly any words beside numbers and names can't be found with
    other names, so they are left out where the share is larger without them.
    Null texts hold nothing. Rows that share an id are judged each by its own
    text, repeated rows once. Items of fewer than five words, or with hardly
    any words beside numbers, have no windows and are never found.
    """
    return leaking(marked(documents), benchmark, similarity).select("document.doc_id", "item_id", "share", "verbatim")


def leaking(texts: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The leaks of ``marked`` documents, with ``document`` in place of its id."""
    items = template_windows(benchmark, "item_id").cache()
    sizes = items.groupBy("item_id").agg(
        F.count_distinct("at").alias("size"), F.count_distinct(F.when(~F.col("dense"), F.col("at"))).alias("templates"))
    asked = items.select("item_id", F.col("at").alias("item_at"), "hash", "dense",
                         F.col("slots").alias("item_slots")).distinct()
    met = template_windows(texts, "document", bit_map(items)).drop("dense").join(asked, "hash")
    # A copy of an item keeps its words at the same distance; each copy may have values of its own.
    copy = ["document", "item_id", (F.col("at") - F.col("item_at")).alias("start")]
    place, same = F.struct("item_at", "dense"), F.col("slots") == F.col("item_slots")

    def names(slots: str):
        return F.filter(slots, lambda v: v.bitwiseAND(KINDS) == NAME_SLOT)

    renamed = names("slots") != names("item_slots")
    copies = met.groupBy(*copy).agg(
        F.collect_set(F.when(~renamed, place)).alias("kept"), F.collect_set(F.when(same, place)).alias("same"),
        F.collect_set(F.when(renamed, F.struct(place.alias("place"), "item_slots", "slots"))).alias("renamed"))
    others = F.udf(consistent, copies.schema["kept"].dataType, useArrow=False)("renamed")

    def all_of(places: str):
        return F.array_distinct(F.flatten(F.collect_set(places)))

    return (copies.withColumn("found", F.concat("kept", others)).groupBy("document", "item_id")
            .agg(all_of("found").alias("found"), all_of("same").alias("same"))
            .withColumn("verbatim", F.size("same") == F.size("found"))
            .join(sizes, "item_id").withColumn("share", F.greatest(
                F.size("found") / F.col("size"),
                F.size(F.filter("found", lambda p: ~p["dense"])) / F.nullif("templates", F.lit(0))))
            .where(F.col("share") >= similarity).select("document", "item_id", "share", "verbatim"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item. Each row is judged by its text, with or without an id."""
    # Written down, the few leaks have a known size, so that Spark needn't shuffle all texts to drop them.
    leaks = checkpointed(leaking(marked(documents), benchmark).select("document.*").distinct())
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["doc_id"])
                          & (F.xxhash64(documents["text"]) == leaks["mark"]), "left_anti")

"""Finds credentials in texts with one automaton for all rules, and blanks them out."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.automaton import Automaton
from ledgerworks.llm.batches import map_texts, slices


class Rule(NamedTuple):
    """A kind of secret: what comes before it, the secret itself, and how long that must be."""

    kind: str
    prefix: str
    secret: str
    least: int


#: Matches of a rule never overlap; the leftmost one counts, as far as it reaches, even if it proves too short.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", "", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "", "[0-9a-f]{16,}", 16),
    Rule("private_key", "", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    Rule("code_host", "", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat_bot", "", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0),
)
#: The rules that a report can rely on from version to version.
BASE_KINDS = ("assign", "access", "hex")


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...]):
        whole = [r.prefix + r.secret for r in rules]
        self.rules = rules
        self.anywhere = Automaton(whole)
        self.one = [Automaton([p]) for p in whole]
        self.forward = [Automaton([p], anywhere=False) for p in whole]
        self.backward = [Automaton([p], anywhere=False, backward=True) for p in whole]
        self.prefixes = [Automaton([r.prefix], anywhere=False) if r.prefix else None for r in rules]

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end (exclusive, in code points) of the secrets in each text, by start, then in the order of the rules."""
        encoded = [t.encode() for t in texts]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        done: dict[tuple[int, int], int] = {}  # where the last match of a rule ended
        following: dict[tuple[int, int], int] = {}  # where its next one may end first
        for text, end, bits in zip(*(x.tolist() for x in self.anywhere.scan(encoded)), strict=True):
            data = encoded[text]
            for k, rule in enumerate(self.rules):
                after = done.get((text, k), 0)
                if not bits >> k & 1 or end <= after or end < following.get((text, k), 0):
                    continue
                start = self.backward[k].longest(data, end, after)
                if start is None:  # it began inside the match before it, so the search starts anew behind that
                    following[text, k] = self.one[k].first_end(data, after) or len(data) + 1
                    continue
                stop = done[text, k] = self.forward[k].longest(data, start, len(data))
                value = self.prefixes[k].longest(data, start, stop) if self.prefixes[k] else start
                if stop - value >= rule.least:
                    found[text].append((start, k, stop))
        out = []
        for data, spans in zip(encoded, found, strict=True):
            places = characters_before(data, sorted({place for a, _, b in spans for place in (a, b)}))
            out.append([(self.rules[k].kind, places[a], places[b]) for a, k, b in sorted(spans)])
        return out


def characters_before(data: bytes, places: list[int]) -> dict[int, int]:
    """How many characters of a UTF-8 text lie before each byte; ``places`` ascend."""
    starts = [0, *places]
    counts = accumulate(len(data[a:b].decode()) for a, b in pairwise(starts))
    return dict(zip(places, counts, strict=True))


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    """The automata for a set of rules, compiled once where a job is planned and sent to its tasks."""
    return SecretScanner(rules)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in code points; empty for clean, empty and null texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    compiled = scanner(rules)

    def found(texts: list[str]) -> dict[str, pa.Array]:
        spans = compiled.spans(texts)
        return {"secrets": pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in spans],
                                    kind)}

    return map_texts(documents, found, "secrets array<struct<kind string, start long, end long>>")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of their spans, and the spans of all rules.

    Spans are written as ``kind:start:end``, joined by commas. A text without
    secrets has counts of zero, the digest of an empty string and no spans.
    """
    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return find_secrets(documents).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def blank_out(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret replaced by its kind in square brackets; overlapping ones by the first one's kind."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, all columns kept, with secrets blanked out of ``text``. Null texts stay null; every row stays.

    ``n_chars``, where there is one, follows the new text.
    """
    compiled = scanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for part in slices(batch):
                texts = part["text"].to_pylist()
                spans = compiled.spans([t or "" for t in texts])
                clean = [t and blank_out(t, s) for t, s in zip(texts, spans, strict=True)]
                yield part.set_column(place, part.schema.field(place), pa.array(clean, part.schema.field(place).type))

    out = documents.mapInArrow(run, documents.schema)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out

"""A ledger of quality rules: each text is measured once, and every decision reads the stored bits.

A ledger row holds a text's measurements and one failure bit per rule. A
policy is a set of rules, so changing it, comparing versions or asking what a
rule is worth costs a bitwise "and", not another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 5

#: When a text fails, in terms of its measurements. A rule's place is its bit in the ledger: add new ones at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
}
#: Versions of what makes a text unfit.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def held(value: Column, body: Callable[[Column], Column]) -> Column:
    """Computes a value once for an expression that reads it many times."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that the text has twice or more, the first time included."""
    def window_hashes(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))

    def repeats(sorted_windows: Column) -> Column:
        def same(i: Column, window: Column) -> Column:
            return F.coalesce(F.get(sorted_windows, i)["hash"] == window["hash"], F.lit(False))

        return F.transform(F.filter(sorted_windows, lambda w, i: same(i - 1, w) | same(i + 1, w)), lambda w: w["at"])

    def covered(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(starts), nothing, lambda done, at: F.struct(
            (done["words"] + at + WINDOW_WORDS - F.greatest(at, done["end"])).alias("words"),
            (at + WINDOW_WORDS).alias("end")), lambda done: done["words"])

    def counted(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            covered(held(placed, repeats)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(held(held(hashes, window_hashes), counted))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of every text, and ``failures``: a bit for each rule that it fails.

    A null text has no words, like an empty one. Repeated rows get a row each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"))

    words = held(F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""), measured)
    by_line = held(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    rows = documents.select(
        "doc_id", words.alias("words"), by_line.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    rows = rows.select("doc_id", "words.*", "lines.*", "n_symbols", "n_capitals")
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0).cast("long") for k, rule in enumerate(RULES.values())]
    return rows.withColumn("failures", reduce(Column.bitwiseOR, bits))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) != 0


def quality_verdicts(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """Every text's measurements, whether it fails the base rules, and whether a policy keeps it."""
    return rule_ledger(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("base") & ~fails(policy)).alias("kept"),
        "n_lines", "n_capitals", "failures")


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: how many texts fail it, and how many the policy would keep without it.

    The ledger is first summed up by its combinations of failures, of which
    there are few, whatever the number of texts. An empty ledger gives no rows.
    """
    combined = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    names = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask(policy) & 1 << k).cast("long").alias("bit"))
                      for k, rule in enumerate(RULES) if rule in POLICIES[policy]))
    return (combined.select("*", F.inline(names)).groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("failing_only_this")))

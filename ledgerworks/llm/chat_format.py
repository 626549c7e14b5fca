r"""Rebuilds conversations from their event logs and writes them as training text.

A message is whatever its events leave of it: streamed pieces are appended,
edits replace its text, and a regeneration starts it anew and drops the
messages after it. The final messages are written as

    <turn>role
    text</turn>

and a backslash is put into anything in a text that looks like these marks,
so that a reader gets every text back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
#: The role whose texts a model is trained to write.
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Every mark gets one more backslash after its first sign."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of the messages that an event log ends with.

    ``events`` has ``conv_id``, ``seq`` (the order of events), ``turn`` (the
    message that an event is about), ``kind``, ``role`` and ``text``. Kinds
    are ``message`` and ``edit`` (the text is now this), ``delta`` (this comes
    after it) and ``regenerate`` (like ``edit``, and later turns so far are
    dropped). Null texts are empty; a message has the last role named for it.
    """
    earlier = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    message = Window.partitionBy("conv_id", "turn")
    sets = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(message)
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message)
    drops = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier)
    live = (events.withColumns({"sets": sets, "drops": drops, "role": role})
            .where("seq >= coalesce(sets, seq) and (drops is null or seq > drops)"))
    pieces = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "turn").agg(
        F.first("role").alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def formatted(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments``: the pieces that make up its training text, and whether a loss counts on each."""
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    parts = F.array(
        F.struct(F.concat(F.lit(OPEN), escaped(role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(F.coalesce("text", F.lit(""))).alias("text"),
                 F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
    turns = F.sort_array(F.collect_list(F.struct("turn", parts.alias("parts"))))
    return messages.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda t: t["parts"])).alias("segments"))


def read_back(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted``, its ``turns`` (role and text) and ``learned``, the text that a loss counts on."""
    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.regexp_replace(unescaped(F.substring(head, len(OPEN) + 1, 1 << 30)), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        return F.struct(F.regexp_replace(role, r"\\\\", r"\\").alias("role"),
                        unescaped(F.regexp_replace(block, r"\A[^\n]*\n", "")).alias("text"))

    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    rows = conversations.select("conv_id", whole.alias("formatted"), F.array_join(learned, "").alias("learned"))
    blocks = F.split("formatted", CLOSE)
    return rows.select("conv_id", "formatted", "learned",
                       F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turn).alias("turns"))


def training_chats(conversations: DataFrame) -> DataFrame:
    """Formats a table of finished messages and sums up what a reader gets back.

    Rows of a conversation count in the order of ``turn``; rows that share a
    turn are messages of their own, by role and text. Null texts are empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select("conv_id", F.row_number().over(order).alias("seq"), F.lit("message").alias("kind"),
                                  "role", "text").withColumn("turn", F.col("seq"))
    back = read_back(formatted(final_messages(events)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

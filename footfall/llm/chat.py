"""Training text of conversations, rebuilt from the log of their events.

A chat service records what happened: answers stream in as deltas, a message may be edited, an
answer may be generated again.  The log is folded into final messages, and these are rendered
turn by turn as ``[INST] role [/INST]text</s>``.  Control strings inside texts are escaped, so
that no text can pretend to end a turn and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
ROLE_START, ROLE_END, TURN_END = "[INST] ", " [/INST]", "</s>"

_FIRST = -(1 << 63)
_CONTROL = r"(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, and one more where one is already inside."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log of (conv_id, turn, role, seq, kind, text) events, one row per turn.

    In order of ``seq``, a ``delta`` adds its text to the turn's message, an ``edit`` replaces
    all of it, and ``regenerate`` drops it, so that later deltas write it anew.  Null texts are
    empty, events with a null seq come first, and repeated events count each time.  A turn's
    role is that of its first event.  Further columns are ignored.
    """
    log = events.select("conv_id", "turn", "role", F.coalesce("seq", F.lit(_FIRST)).alias("seq"), "kind", "text")
    fresh = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    messages = log.groupBy("conv_id", "turn").agg(
        F.min(F.struct("seq", "role"))["role"].alias("role"), F.coalesce(fresh, F.lit(_FIRST)).alias("_fresh"),
        F.sort_array(F.collect_list(F.struct("seq", "kind", "text"))).alias("_log"))
    said = F.transform(F.filter("_log", lambda e: e["seq"] >= F.col("_fresh")),
                       lambda e: F.when(e["kind"] == "regenerate", "").otherwise(F.coalesce(e["text"], F.lit(""))))
    return messages.select("conv_id", "turn", "role", F.array_join(said, "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) messages, in order of turn.

    Returns conv_id, formatted (the training text) and segments, the same text in parts with
    the loss mask: ``learn`` is true for what a model is trained to say, the escaped texts of
    the assistant.  Null roles and texts are empty; repeated rows are rendered each time.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    parts = F.transform("_turns", lambda t: F.array(
        part(F.concat(F.lit(ROLE_START), escape(t["role"]), F.lit(ROLE_END)), F.lit(False)),
        part(escape(t["text"]), t["role"] == LEARNED_ROLE), part(F.lit(TURN_END), F.lit(False))))
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns")).select("conv_id", F.flatten(parts).alias("segments"))
    return whole.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuild conversations from their events and render them."""
    return render(fold_events(events))


def read_turns(formatted: str | Column = "formatted") -> Column:
    """Role and text of every turn of a rendered conversation."""
    turns = F.split(formatted, TURN_END, -1)
    return F.transform(F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0))), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(ROLE_START) + 1)), ROLE_END, 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^\[INST\] .*? \[/INST\]", "")).alias("text")))


def read_learned(segments: str | Column = "segments") -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def summarise(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what a rendered conversation says, read back from its text and mask."""
    written = F.array_join(F.transform(read_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.col(text).cast("binary"), 256)
    return (formatted.withColumn("_turns", written).withColumn("_learned", read_learned())
            .select("conv_id", (F.size(F.split("formatted", TURN_END, -1)) - 1).cast("long").alias("n_turns"), digest("_turns").alias("turns_sha256"),
                    F.length("_learned").cast("long").alias("loss_chars"), digest("_learned").alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))

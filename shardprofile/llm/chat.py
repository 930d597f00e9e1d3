"""Chat transcripts rebuilt from event logs and rendered for training.

A log row is one event of a message: ``start`` opens the message with its role
and first text, ``delta`` appends streamed text, ``edit`` replaces the text and
``regenerate`` drops it so that later deltas write it anew.  Events are grouped
by conversation, put in sequence and folded into final messages, which are then
rendered as

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts are escaped by a backslash after their
``<``, which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with no ``<|`` left: ``<|`` becomes ``<\\|``, and ``<\\|`` becomes ``<\\\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line: a newline ends it in the transcript."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def events_of_turns(turns: DataFrame) -> DataFrame:
    """An event log for finished turns (conv_id, turn, role, text): one ``start`` per row.

    Rows of equal or missing turn number are messages of their own, in order of
    role and text, nulls first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select(
        "conv_id", place.alias("message"), place.alias("sequence"), F.lit("start").alias("event"), "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, messages) of an event log.

    The log has conv_id, message, sequence, event, role and text.  Messages stand
    in order of their first event.  Null text and roles are empty, a message
    whose ``start`` is missing has the first role that any of its events names,
    and other events than the four are ignored.  Events of equal sequence apply in order of
    name and text.
    """
    known = events.where(F.col("event").isin("start", "delta", "edit", "regenerate"))
    step = F.struct("sequence", "event", F.coalesce("text", F.lit("")).alias("text"), "role")
    rewrites = F.when(F.col("event") != "delta", F.struct("sequence", "event", F.coalesce("text", F.lit("")).alias("text")))
    messages = known.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(step)).alias("steps"), F.max(rewrites).alias("base"),
    )
    # The text since the last event that rewrote it; a regeneration itself has none.
    live = F.filter(
        "steps",
        lambda s: F.col("base").isNull()
        | (F.struct(s["sequence"], s["event"], s["text"]) >= F.col("base")) & (s["event"] != "regenerate"),
    )
    role = F.get(F.filter(F.transform("steps", lambda s: s["role"]), lambda r: r.isNotNull()), 0)
    folded = messages.select(
        "conv_id",
        F.struct(
            F.get("steps", 0)["sequence"].alias("sequence"), "message",
            F.coalesce(role, F.lit("")).alias("role"),
            F.array_join(F.transform(live, lambda s: s["text"]), "").alias("text"),
        ).alias("message"),
    )
    return folded.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))


def render(conversations: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Transcripts (conv_id, formatted, segments) of folded conversations.

    ``segments`` cuts ``formatted`` into consecutive pieces with a flag ``loss``,
    true for the texts of ``learned_role`` alone: neither the markers nor the
    line naming the role are learned.
    """
    pieces = F.flatten(F.transform("messages", lambda m: F.array(
        F.struct(F.concat(F.lit(START), _escape_role(m["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(m["text"]).alias("text"), (m["role"] == learned_role).alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
    )))
    return conversations.select("conv_id", pieces.alias("segments")).select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) written in a transcript."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    written = F.slice(parts, F.lit(2), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 2 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(written, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was before escaping, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` rendered and read back, as counts and digests.

    ``turns_sha256`` covers role and text of each turn, a newline after each;
    ``loss_sha256`` covers the learned text.
    """
    rendered = render(fold_events(events_of_turns(turns)))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rendered.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

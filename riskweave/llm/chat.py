"""Chat training texts from event logs of conversations.

A conversation is logged as events: a message begins, further text streams in,
the message is edited, or it is generated anew.  The events are partitioned by
conversation, sorted by sequence number and folded into the final messages,
which are rendered with a template.  Everything is done by DataFrame
expressions.  The template's control strings are escaped where they occur in a
text, so that the turns can be read back from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = "### "
END = "</turn>"
#: A turn without its end: role and text.
HEADED = r"(?s)^### ((?:[^\\:]|\\.)*+):\n(.*)$"
#: Events that start a message's text anew; ``delta`` events add to it.
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    for plain, safe in (("\\", "\\\\"), (END, "<\\/turn>"), (TURN, "\\" + TURN)):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: the final messages, numbered from 1.

    ``events`` has ``conv_id``, ``seq``, ``kind`` (``message``, ``delta``,
    ``edit`` or ``regenerate``), ``role`` and ``text``.  A null kind begins a
    message, as does the first event of a conversation; null texts and roles
    are empty, and null sequence numbers come first.  Events with the same
    number are taken in the order message, others, then by role and text, so
    that a repeated message event is a message of its own.
    """
    kind = F.coalesce("kind", F.lit("message"))
    opens = (kind == "message").cast("int")
    order = Window.partitionBy("conv_id").orderBy("seq", F.desc("__opens"), "role", "text", "kind")
    events = events.select("conv_id", "seq", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), kind.alias("kind"), opens.alias("__opens"))
    events = events.withColumn("at", F.row_number().over(order))
    opens = (F.col("__opens") == 1) | (F.col("at") == 1)
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumns({
        "message": F.count_if(opens).over(so_far),
        "version": F.count_if(opens | F.col("kind").isin(*RESETS)).over(so_far),
        "role": F.when(opens, F.col("role")),
    })
    # The text of each version is joined once; the last version of a message stands.
    versions = events.groupBy("conv_id", "message", "version").agg(
        F.max("role").alias("role"), F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
    return versions.groupBy("conv_id", "message").agg(
        F.max("role").alias("role"),
        F.array_join(F.max_by("parts", "version")["text"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, segments)``: each conversation as pieces of text with their loss mask.

    Joined, the ``text`` of the segments is the formatted conversation.
    ``loss`` is true for what the model should learn: the assistant's texts.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        piece(F.concat(F.lit(TURN), F.replace(escape(turn["role"]), F.lit(":"), F.lit("\\:")), F.lit(":\n")), F.lit(False)),
        piece(escape(turn["text"]), turn["role"] == "assistant"),
        piece(F.lit(f"\n{END}\n"), F.lit(False)))))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", segments.alias("segments"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Formatted conversations from their event log; see ``fold_events`` and ``render``."""
    return render(fold_events(events))


def log_of_turns(turns: DataFrame) -> DataFrame:
    """The event log of finished conversations, where every row is one whole message."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, with role and text as they were."""
    turns = F.split(formatted, f"\n{END}\n")
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda turn: F.struct(
        unescape(F.regexp_extract(turn, HEADED, 1)).alias("role"),
        unescape(F.regexp_extract(turn, HEADED, 2)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The digests
    show whether a later step still sees the same turns and the same text under
    the loss mask.
    """
    found = format_conversations(log_of_turns(turns)).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"),
        unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("loss"))
    found = found.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))

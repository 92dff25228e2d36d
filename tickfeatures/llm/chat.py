r"""Chat logs made into training text.

A chat service logs events: a message begins, a reply arrives in pieces, a user
edits what they wrote, a reply is generated again.  ``final_messages`` partitions
the log by conversation, sorts each message's events by sequence and folds them
into the text that was left in the end.

``format_turns`` writes each message between control strings::

    <|im_start|>user<|im_sep|>How are you?<|im_end|>

Control strings of any common chat format that stand in a text would be read as
control tokens, so they get a backslash behind their first character.  Strings
that have backslashes there already get one more; the original text can
therefore always be read back, and all other text stays as it is.

The result has one row per message, in the order of ``position``, so that a
conversation of any length can be formatted; its training text is its rows
joined.  ``check_turns`` reads that text back and digests it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of common chat formats.
CONTROL = (
    BEGIN, BETWEEN, END, "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>", "<s>", "</s>",
    "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)


def _marked(first: str, tail: str) -> str:
    """A pattern of the control strings that begin with ``first``, with any backslashes behind it and then ``tail``."""
    rests = "|".join(re.sub(r"([|\[\]])", r"\\\1", c[1:]) for c in CONTROL if c[0] == first)
    return rf"(\{first}\\*){tail}(?={rests})"


# Events after which a message's text begins anew; "delta" adds to it and others, such as receipts, change nothing.
BEGINNINGS = ("message", "edit", "regenerate")


def escape(text: Column | str) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, _marked("<", "") + "|" + _marked("[", ""), r"$1$2\\")


def unescape(text: Column | str) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _marked("<", r"\\") + "|" + _marked("[", r"\\"), "$1$2")


def final_messages(log: DataFrame, conversation: str = "conversation") -> DataFrame:
    """``(conversation, message, position, role, text)`` from a log of events.

    The log has the columns ``message`` (an id that is unique within the conversation), ``sequence``, ``event``,
    ``role`` and ``text``.  ``position`` is the message's first sequence number and ``role`` the first that is told.
    An event that was delivered twice counts once, and a null text or role is empty.  Messages are folded one by one,
    so a long conversation may be spread over many tasks.
    """
    begun = F.max(F.when(F.col("event").isin(*BEGINNINGS), F.struct("sequence", "event")))
    events = F.array_sort(F.collect_set(F.when(
        F.col("event").isin("delta", *BEGINNINGS), F.struct("sequence", "event", F.coalesce("text", F.lit("")).alias("text"))
    )))
    first_role = F.min(F.when(F.col("role").isNotNull(), F.struct("sequence", "role")))
    folded = log.groupBy(conversation, "message").agg(
        F.min("sequence").alias("position"), F.coalesce(first_role["role"], F.lit("")).alias("role"),
        begun.alias("_begun"), events.alias("_events"),
    )

    def counts(e: Column) -> Column:
        return F.col("_begun").isNull() | ~(F.coalesce(e["sequence"] < F.col("_begun.sequence"), F.lit(False)))

    texts = F.transform(F.filter("_events", counts), lambda e: e["text"])
    return folded.select(conversation, "message", "position", "role", F.array_join(texts, "").alias("text"))


def format_turns(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``messages`` with ``formatted`` and the part of it to learn from, ``loss_start`` and ``loss_length``.

    Both are in characters; the length is 0 for messages of other roles.
    """
    before = F.concat(F.lit(BEGIN), escape("role"), F.lit(BETWEEN))
    text = escape("text")
    return messages.withColumns({
        "formatted": F.concat(before, text, F.lit(END)),
        "loss_start": F.length(before),
        "loss_length": F.when(F.col("role") == trained_role, F.length(text)).otherwise(0),
    })


def check_turns(turns: DataFrame, conversation: str = "conversation") -> DataFrame:
    """Digests of every formatted conversation, from ``formatted`` and the loss spans alone.

    ``turns_sha256`` covers role and text of all turns, each followed by a line feed, ``loss_sha256`` the text to learn
    from.  Messages pass through in order, one batch at a time, whatever a conversation's length.
    """
    marks = "|".join(re.sub(r"([|])", r"\\\1", m) for m in (BEGIN, BETWEEN, END))
    parts = F.split("formatted", marks)
    read = turns.select(
        F.col(conversation).alias("conversation"), "position", "message",
        unescape(F.get(parts, F.lit(1))).alias("role"), unescape(F.get(parts, F.lit(2))).alias("text"),
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))).alias("loss"),
        F.length("formatted").alias("length"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said, learned = hashlib.sha256(), hashlib.sha256()
        count = loss_chars = chars = 0
        for batch in batches:
            names = batch["conversation"]
            for role, text, loss in zip(*(batch[c].to_pylist() for c in ("role", "text", "loss"))):
                said.update(f"{role}\n{text}\n".encode())
                learned.update(loss.encode())
                loss_chars += len(loss)
            count += len(batch)
            chars += sum(batch["length"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [names.slice(0, 1), *(pa.array([v]) for v in (count, said.hexdigest(), loss_chars, learned.hexdigest(), chars))],
            ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
        )

    return (
        read.repartition("conversation").sortWithinPartitions("conversation", "position", "message")
        .groupBy("conversation").applyInArrow(
            digest,
            f"conversation {dict(turns.dtypes)[conversation]}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
            "loss_sha256 string, formatted_chars bigint",
        ).withColumnRenamed("conversation", conversation)
    )

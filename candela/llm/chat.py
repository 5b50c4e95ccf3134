"""Chat training text from event logs of conversations.

Applications log a conversation as it happens: messages start, stream in
pieces, get edited or are generated anew. Folding a message's events in order
gives its final text; the messages in order give the conversation. Each message
becomes one segment of the formatted conversation,

    <|im_start|>role
    text<|im_end|>

and a conversation of any length is its segments one after another. Texts can't
break out of their segment: control strings of common chat templates are broken
up by a backslash, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_START, _END = "<|im_start|>", "<|im_end|>\n"
_RISKY = "(" + "|".join([r"\\", *(re.escape(c[0]) + "(?=" + re.escape(c[1:]) + ")" for c in CONTROL_STRINGS)]) + ")"
_DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: Column) -> Column:
    """Put a backslash behind every backslash and behind the first character of a control string."""
    return F.regexp_replace(text, _RISKY, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, message, kind, role, text) into final messages.

    Kinds: ``start`` opens a message with its role, ``delta`` appends to its text,
    ``edit`` replaces it and ``regenerate`` empties it. Returns conv_id, ``place``
    (the message's first sequence number), role and text. Null texts and roles
    count as empty. Events of equal sequence number are taken in order of kind
    and text. Each message is folded by itself, so a long conversation spreads
    over many tasks.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    groups = events.groupBy("conv_id", "message").agg(F.min("seq").alias("place"), F.max("role").alias("role"), F.sort_array(F.collect_list(event)).alias("events"))
    step = lambda text, e: F.when(e["kind"] == "delta", F.array_append(text, e["text"])).otherwise(F.array(e["text"]))
    folded = F.aggregate("events", F.array().cast("array<string>"), step, lambda pieces: F.array_join(pieces, ""))
    return groups.select("conv_id", "place", F.coalesce("role", F.lit("")).alias("role"), folded.alias("text"))


def formatted(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """A segment per message, and which of its characters count for the training loss.

    Returns conv_id, place, ``segment``, ``loss_from`` and ``loss_length`` (0 for
    other roles than ``learnt_role``). Line breaks in roles become blanks.
    """
    text = escape(F.col("text"))
    head = F.concat(F.lit(_START), escape(F.translate("role", "\n", " ")), F.lit("\n"))
    length = F.when(F.col("role") == learnt_role, F.length(text)).otherwise(0)
    return messages.select("conv_id", "place", F.concat(head, text, F.lit(_END)).alias("segment"), F.length(head).alias("loss_from"), length.alias("loss_length"))


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back and describe each.

    Returns conv_id, ``n_turns``, ``turns_sha256`` (of role, line break, text and
    line break per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped
    text that counts for the loss) and ``formatted_chars``. Segments stream
    through in order, so that a task holds a few at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, digests = None, [], []

        def row() -> pa.RecordBatch:
            values = [current[0], counts[0], digests[0].hexdigest(), counts[1], digests[1].hexdigest(), counts[2]]
            names = [field.split()[0] for field in _DIGESTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names=names)

        for batch in batches:
            for conv_id, role, text, loss, size in zip(*(column.to_pylist() for column in batch.columns)):
                if current != (conv_id,):
                    if current:
                        yield row()
                    current, counts, digests = (conv_id,), [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                digests[0].update(f"{role}\n{text}\n".encode())
                digests[1].update(loss.encode())
                counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + size]
        if current:
            yield row()

    body = F.substr("segment", F.col("loss_from") + 1, F.length("segment") - F.col("loss_from") - len(_END))
    role = F.substr("segment", F.lit(len(_START) + 1), F.col("loss_from") - len(_START) - 1)
    loss = F.substr("segment", F.col("loss_from") + 1, F.col("loss_length"))
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", unescape(role).alias("role"), unescape(body).alias("text"), unescape(loss).alias("loss"), F.length("segment").alias("size")).mapInArrow(run, _DIGESTS)


def format_conversations(events: DataFrame, folder: str) -> DataFrame:
    """Fold, format and write conversations to ``folder``, and return their segments as stored."""
    formatted(final_messages(events)).write.parquet(folder)
    return events.sparkSession.read.parquet(folder)

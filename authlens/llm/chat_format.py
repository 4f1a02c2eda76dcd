"""Chat transcripts as training text, with the parts a model learns from marked.

The turns of a conversation are collected, sorted and joined by Spark
expressions alone.  Neighbouring turns of one role become one message:

    <|im_start|>user\\nfirst<|im_part|>second<|im_end|>\\n<|im_start|>assistant\\n...

Control strings that stand in a turn's own text get a backslash behind their
first character, so no text can end its turn or open another, and reading the
result takes exactly that backslash away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>\n"

# What follows the first character of control strings in common chat templates.
_AFTER_ANGLE = r"\|[^|<>]*\|>|/?(?:s|SYS|bos|eos|pad|unk|start_of_turn|end_of_turn)>"
_AFTER_BRACKET = r"/?(?:INST|SYSTEM_PROMPT|AVAILABLE_TOOLS|TOOL_CALLS|TOOL_RESULTS)\]"
_CONTROL = rf"(<(?=\\*(?:{_AFTER_ANGLE}))|\[(?=\\*{_AFTER_BRACKET}))"
_ESCAPED = rf"(<(?=\\+(?:{_AFTER_ANGLE}))|\[(?=\\+{_AFTER_BRACKET}))\\"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _as_written(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``segments``.

    ``segments`` (``text``, ``loss``) put together are ``text``; ``loss`` marks
    the texts of ``learned_role``, without any template.  ``turns`` has
    ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.

    Null roles and texts count as empty.  Turns with one number follow each
    other by role and text, unnumbered ones come first, and repeated rows stay.
    A turn without ``conv_id`` is a conversation of its own.  A conversation is
    one row of the result, so it has to fit into one (2 GB).
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", row.alias("row"))
    sorted_turns = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    single = rows.where("conv_id is null").select("conv_id", F.array("row").alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    opens = F.filter(places, lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    messages = F.transform("opens", lambda first, i: F.slice(
        "turns", first, F.coalesce(F.get("opens", i + 1), F.size("turns") + 1) - first))
    return (sorted_turns.unionByName(single)
            .withColumn("opens", opens)
            .select("conv_id", F.flatten(F.transform(messages, lambda m: _segments(m, learned_role))).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("text"), "segments"))


def _segments(message: Column, learned_role: str) -> Column:
    """The pieces of one message, an array of turns of one role."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    role = F.get(message, F.lit(0))["role"]
    start = F.concat(F.lit(START), escape(_one_line(role)), F.lit("\n"))
    texts = F.transform(message, lambda turn, i: F.array(
        piece(F.when(i == 0, start).otherwise(F.lit(PART)), F.lit(False)),
        piece(escape(turn["text"]), turn["role"] == learned_role)))
    return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted ``text`` was made from, in order."""
    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_part\|>", -1), lambda part: F.struct(
            _as_written(unescape(role)).alias("role"), unescape(part).alias("text")))

    messages = F.split(text, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns))


def with_digests(formatted: DataFrame) -> DataFrame:
    """Numbers and SHA-256 digests of the turns and of the learned text, both read back from the formatted rows."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select("conv_id", read_turns(F.col("text")).alias("turns"), F.array_join(learned, "").alias("learned"),
                             F.length("text").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), _sha256(F.col("learned")).alias("loss_sha256"), "formatted_chars"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)

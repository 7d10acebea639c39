"""Chat transcripts for training: turns become one marked text per conversation, with column functions only.

The turns of a conversation are collected and sorted, neighbouring turns of one role merge into one message,
and the messages are joined with control strings between them:

    <|start|>user<|message|>first question<|break|>second question<|end|><|start|>assistant<|message|>answer<|end|>

A text that itself contains a control string, of this template or of other common ones, gets a backslash
into it, so nothing a user wrote can open or close a turn. ``read_turns`` takes the backslashes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, BREAK, END = "<|start|>", "<|message|>", "<|break|>", "<|end|>"
# What follows the first character of a control string: here <|...|>, and <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undoes ``escape``, whatever the text held."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _REST, "$1$2")


def _merged(turns: Column) -> Column:
    """Messages (role, texts) of sorted turns (turn, role, text)."""
    def add(messages, t):
        last = F.element_at(messages, -1)
        joined = F.struct(t.role.alias("role"), F.concat(last.texts, F.array(t.text)).alias("texts"))
        alone = F.struct(t.role.alias("role"), F.array(t.text).alias("texts"))
        return (F.when((F.size(messages) > 0) & (F.try_element_at(messages, F.lit(-1)).role == t.role),
                       F.concat(F.slice(messages, 1, F.size(messages) - 1), F.array(joined)))
                .otherwise(F.concat(messages, F.array(alone))))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss)`` with one row per conversation of ``turns`` (one row per turn).

    ``loss`` lists the stretches of ``formatted`` that a model should learn to write, the texts of
    ``learn_role``, as (start, length) in bytes of UTF-8.

    Turns stand in the order of their number, a null number first; equal numbers in the order of role and
    text. Repeated rows are turns of their own. Null roles and texts count as empty, rows with a null id
    make one conversation, and an empty table gives no rows. A conversation is one value of the result, so
    it must fit into 2 GB.
    """
    def clean(name):
        return escape(F.coalesce(F.col(name).cast("string"), F.lit("")))

    collected = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), clean(role_col).alias("role"), clean(text_col).alias("text")))).alias("turns"))

    def pieces(message):
        return F.transform(message.texts, lambda text, i: F.struct(
            F.when(i == 0, F.concat(F.lit(START), message.role, F.lit(MESSAGE))).otherwise(F.lit(BREAK)).alias("before"),
            text.alias("text"), F.when(i == F.size(message.texts) - 1, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (message.role == learn_role).alias("learn")))

    def mark(seen, p):
        start = seen.bytes + F.octet_length(p.before)
        span = F.struct(start.alias("start"), F.octet_length(p.text).alias("length"))
        return F.struct((start + F.octet_length(p.text) + F.octet_length(p.after)).alias("bytes"),
                        F.when(p.learn, F.concat(seen.spans, F.array(span))).otherwise(seen.spans).alias("spans"))

    nothing = F.struct(F.lit(0).alias("bytes"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (collected.select("conv_id", _merged(F.col("turns")).alias("messages"))
            .select("conv_id", F.flatten(F.transform("messages", pieces)).alias("pieces"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: F.concat(p.before, p.text, p.after)), "").alias("formatted"),
                    F.aggregate("pieces", nothing, mark, lambda seen: seen.spans).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that ``format_conversations`` put into a text, in order."""
    def turns(message):
        parts = F.split(F.substr(message, F.lit(len(START) + 1)), MESSAGE.replace("|", r"\|"))
        return F.transform(F.split(parts[1], BREAK.replace("|", r"\|")),
                           lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    messages = F.filter(F.split(formatted, END.replace("|", r"\|")), lambda m: m != "")
    return F.flatten(F.transform(messages, turns))


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order, as they were before escaping."""
    raw = formatted.cast("binary")
    return F.transform(loss, lambda s: unescape(F.substr(raw, s.start + 1, s.length).cast("string")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``, all read back from the
    formatted conversations: a check that formatting lost nothing, and a key for finding equal ones."""
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (format_conversations(turns)
            .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                    F.array_join(read_learned(F.col("formatted"), F.col("loss")), "").alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))

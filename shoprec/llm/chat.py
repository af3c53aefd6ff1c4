"""Chat formatting: one training example per assistant turn, with DataFrame functions only.

Every assistant turn becomes an example whose context is all turns before it
and whose reply alone is trainable.  Control marks frame the turns; the same
marks inside a text are escaped, so formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
# Any "<|", "<s>", "</s>", "[INST]" or "[/INST]", with the backslashes that
# escaping has already put behind its first character.
_MARK = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with control strings broken up by a backslash (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), escape(role), F.lit(BODY), escape(text), F.lit(END))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>> of formatted turns."""
    parts = F.filter(F.split(formatted, r"<\|start\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, BODY, -1), END, 1)).alias("text")))


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One example per assistant turn: (conv_id, example, context, reply).

    ``context`` holds all turns before the reply and the opening of the reply's
    own turn; ``reply`` is the escaped reply and its end mark, the only
    trainable part.  Turns without an answer after them close the conversation
    as a last example whose reply is null, so no turn is lost.  Rows are
    ordered by turn (null first), then role and text; null roles and texts are
    empty, and rows of a null conversation form one conversation.
    """
    rows = turns.select(F.col(conversation).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    ends = F.filter(F.sequence(F.lit(1), F.size("rows")), lambda i: (F.element_at("rows", i)["role"] == ASSISTANT)
                    | (i == F.size("rows")))
    formatted = F.transform("rows", lambda r: format_turn(r["role"], r["text"]))
    each = whole.select("conv_id", "rows", formatted.alias("formatted"), F.posexplode(ends).alias("example", "at"))
    last = F.element_at("rows", F.col("at"))
    answered = last["role"] == ASSISTANT
    before = F.array_join(F.slice("formatted", F.lit(1), F.col("at") - 1), "")
    opening = F.lit(START + ASSISTANT + BODY)
    return each.select(
        "conv_id", "example",
        F.when(answered, F.concat(before, opening)).otherwise(F.concat(before, F.element_at("formatted", F.col("at")))).alias("context"),
        F.when(answered, F.concat(escape(last["text"]), F.lit(END))).alias("reply"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold, read back from the formatted text.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the
    trainable replies in order, and ``formatted_chars`` all formatted text.
    """
    reply = unescape(F.substring_index("reply", END, 1))
    held = examples.groupBy("conv_id").agg(
        F.max_by(F.concat("context", F.coalesce("reply", F.lit(""))), "example").alias("whole"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", reply.alias("reply")))))
        .alias("replies"),
        F.sum(F.length("context") + F.coalesce(F.length("reply"), F.lit(0))).alias("formatted_chars"))
    loss = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    read = held.select("conv_id", read_turns(F.col("whole")).alias("turns"), loss.alias("loss"), "formatted_chars")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))

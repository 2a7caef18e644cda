"""Chat turns rendered as one training text each conversation, safe to read back.

Every turn is rendered as it is and parsed again.  If the parser doesn't return the very
turn, its control strings are escaped, which always does.  The grammar:

    conversation = turn*
    turn         = "[INST]" role newline text "[/INST]"      any role but assistant
                 | text "</s>"                               assistant
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"

_CONTROL = r"</?s>|\[/?INST\]"
_AFTER_TURN = r"(?<=</s>|\[/INST\])"
#: What escaping replaces, in this order; reading back goes the other way.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))
_NEWLINE = ("\n", "&#10;")  # in roles, which end with a newline


def _replace_all(text: Column, pairs) -> Column:
    return reduce(lambda out, pair: F.replace(out, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def escape(text: Column) -> Column:
    """The text without any character that begins a control string or an escape."""
    return _replace_all(text, _ESCAPES)


def unescape(text: Column) -> Column:
    return _replace_all(text, [(new, old) for old, new in reversed((*_ESCAPES, _NEWLINE))])


def _render(role: Column, text: Column) -> Column:
    return (F.when(role == ASSISTANT, F.concat(text, F.lit(END)))
            .otherwise(F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE))))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text); a faulty turn is null."""

    def turn(part: Column) -> Column:
        prompt = part.startswith(OPEN)
        inner = F.when(prompt, F.substring(part, F.lit(len(OPEN) + 1), F.length(part) - len(OPEN + CLOSE))
                       ).otherwise(F.substring(part, F.lit(1), F.length(part) - len(END)))
        role = F.when(prompt, F.substring_index(inner, "\n", 1)).otherwise(F.lit(ASSISTANT))
        text = F.when(prompt, F.substring(inner, F.length(role) + 2, F.length(inner))).otherwise(inner)
        closed = F.when(prompt, part.endswith(CLOSE)).otherwise(part.endswith(END))
        return F.when(closed & ~inner.rlike(_CONTROL),
                      F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    parts = F.filter(F.split(formatted, _AFTER_TURN, -1), lambda part: part != "")
    return F.transform(parts, turn)


def render_turn(role: Column, text: Column) -> Column:
    """A turn as it is if it reads back the same, else with its special characters escaped."""
    plain = _render(role, text)
    same = parse(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.when(F.coalesce(same, F.lit(False)), plain).otherwise(
        _render(_replace_all(escape(role), [_NEWLINE]), escape(text)))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` for rows of (conv_id, turn, role, text).

    ``loss`` holds where assistant texts stand in ``formatted`` (start from 0 and length, in
    code points), without their end marks.  Null roles and texts are empty.  Rows with the
    same turn number come by role and text.  A conversation is one training example, so all
    its turns come together in one row.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("rendered", render_turn(F.col("role"), F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    start = F.coalesce(F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = (turns.select("conv_id", F.struct(start.alias("start"), "role", "rendered").alias("t"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    loss = F.transform(F.filter("turns", lambda t: t["role"] == ASSISTANT), lambda t: F.struct(
        t["start"].alias("start"), (F.length(t["rendered"]) - len(END)).cast("long").alias("length")))
    return whole.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"), loss.alias("loss"))


def masked_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))

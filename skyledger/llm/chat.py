"""Format conversations for training, so that a parser gets back exactly what went in.

Grammar of a formatted conversation:

    conversation := turn*
    turn         := "<s>" text "</s>"                    what the assistant says; the model learns this text
                  | "[INST " role "]" text "[/INST]"     anything else; the role is URL-encoded

Each conversation is rendered as it is and parsed again. If the recovered turns
differ from the source, strings in its texts that look like marks are escaped:
a backslash goes behind their bracket. The parser takes one backslash off such
strings, so what it recovers is identical then, whatever the texts say.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_MARK = r"(/?s>|/?INST)"
_TURN = r"(?s)<s>.*?</s>|\[INST [^\]]*\].*?\[/INST\]"


def escape(text: Column) -> Column:
    """Put one more backslash behind the bracket of everything that looks like a mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, "$1$2$3")


def render(turns: Column, text=lambda t: t) -> Column:
    """The formatted conversation of an array of turns with ``role`` and ``text``."""
    learned = lambda t: F.concat(F.lit("<s>"), text(t["text"]), F.lit("</s>"))
    read = lambda t: F.concat(F.lit("[INST "), F.url_encode(t["role"]), F.lit("]"), text(t["text"]), F.lit("[/INST]"))
    return F.array_join(F.transform(turns, lambda t: F.when(t["role"] == LEARNED_ROLE, learned(t)).otherwise(read(t))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def turn(t: Column) -> Column:
        learned = t.startswith("<s>")
        role = F.url_decode(F.regexp_extract(t, r"^\[INST ([^\]]*)\]", 1))
        inner = F.when(learned, F.regexp_extract(t, "(?s)^<s>(.*)</s>$", 1)).otherwise(
            F.regexp_extract(t, r"(?s)^\[INST [^\]]*\](.*)\[/INST\]$", 1)
        )
        return F.struct(
            F.when(learned, F.lit(LEARNED_ROLE)).otherwise(role).alias("role"), unescape(inner).alias("text")
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def learned_text(turns: Column) -> Column:
    """All text that the model learns to say, in order."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == LEARNED_ROLE), lambda t: t["text"]), "")


def loss_spans(formatted: Column) -> Column:
    """Where the learned texts stand in a formatted conversation: an array of ``start`` (from 0) and ``length``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(s: Column, t: Column) -> Column:
        span = F.struct((s["at"] + 3).alias("start"), (F.length(t) - 7).alias("length"))
        spans = F.when(t.startswith("<s>"), F.array_append(s["spans"], span)).otherwise(s["spans"])
        return F.struct((s["at"] + F.length(t)).alias("at"), spans.alias("spans"))

    return F.aggregate(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), start, step, lambda s: s["spans"])


def format_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each conversation, ``(id_col, formatted)``, from one row for each turn.

    Turns follow ``order_col``, nulls first; ties go by role, then text.
    Repeated rows are repeated turns. Null roles and texts count as empty, and a
    null id is a conversation of its own. Other columns are ignored, and an
    empty table gives an empty result. A conversation that parses to other turns
    than it came from would end the run.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turn = F.struct(F.col(order_col).alias("at"), text(role_col).alias("role"), text(text_col).alias("text"))
    whole = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = render(F.col("turns"))
    formatted = whole.select(
        "id", "turns", F.when(parse(plain) == F.col("turns"), plain).otherwise(render(F.col("turns"), escape)).alias("formatted")
    )
    checked = F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not survive formatting: "), F.col("id").cast("string"))).cast("string")
    )
    return formatted.select(F.col("id").alias(id_col), checked.alias("formatted"))

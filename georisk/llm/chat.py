r"""Chat formatting with a grammar round trip, in DataFrame functions only.

A conversation becomes one string of turns:

    [INST]role\ntext[/INST]     a turn to read
    <s>text</s>                 an assistant turn, the part a model learns

Each turn is first written as it is and parsed again. If the parser does not
get the same turn back, because the text holds a mark or something that reads
as an escaped one, the turn is written with its marks escaped and parsed again.
A turn whose text or role holds a mark is always escaped, so that no reader takes it for one.
An escape puts a backslash behind the first character of a mark (``<\/s>``); a
mark that already has backslashes there gets one more, so it can be undone. A role takes one
line: its line breaks become ``\n`` and its backslashes are doubled.

Defined cases: null roles and texts count as empty; turns with the same number
are ordered by role and text, those without one come last; an empty table gives no conversation. A whole
conversation is one output row, as its readers expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
MARK = r"</?s>|\[/?INST\]"
TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(/?s>|/?INST\])", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?s>|/?INST\])", "$1$2$3")


def one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def all_lines(role: Column) -> Column:
    return F.array_join(F.transform(F.split(role, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def render_turn(role: Column, text: Column) -> Column:
    return F.when(role == LEARNED_ROLE, F.concat(F.lit("<s>"), text, F.lit("</s>"))) \
        .otherwise(F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]")))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted string, array<struct<role, text, learned>>."""
    def turn(part: Column) -> Column:
        learned = part.startswith("<s>")
        body = F.when(learned, F.substring(part, F.lit(4), F.length(part) - 7)) \
            .otherwise(F.substring(part, F.lit(7), F.length(part) - 13))
        cut = F.instr(body, "\n")
        return F.struct(
            F.when(learned, F.lit(LEARNED_ROLE)).otherwise(all_lines(unescape(F.substring(body, F.lit(1), cut - 1)))).alias("role"),
            unescape(F.when(learned, body).otherwise(F.substring(body, cut + 1, F.length(body)))).alias("text"),
            learned.alias("learned"))
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), 0), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns) from rows of (conv_id, turn, role, text).

    ``turns`` is what the parser reads from ``formatted``; the job fails if it
    is not the source.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    line = one_line(F.col("role"))
    plain = render_turn(line, F.col("text"))
    back = parse_turns(plain)
    same = (F.size(back) == 1) & (F.element_at(F.concat(back["role"], F.array(F.lit(""))), 1) == F.col("role")) \
        & (F.element_at(F.concat(back["text"], F.array(F.lit(""))), 1) == F.col("text")) \
        & (F.length(F.regexp_replace(plain, TURN, "")) == 0) & ~F.col("text").rlike(MARK) & ~F.col("role").rlike(MARK)
    rows = rows.withColumn("part", F.when(same, plain).otherwise(
        render_turn(escape(line), escape(F.col("text")))))
    whole = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNull(), "turn", "role", "text", "part"))).alias("src"))
    whole = whole.select("conv_id", "src", F.array_join(F.col("src.part"), "").alias("formatted")) \
        .withColumn("turns", parse_turns(F.col("formatted")))
    right = (F.col("turns.role") == F.col("src.role")) & (F.col("turns.text") == F.col("src.text"))
    return whole.select("conv_id", "formatted", F.when(right, F.col("turns")).otherwise(
        F.raise_error(F.lit("a conversation does not survive the round trip"))).alias("turns"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the learned text, both read back from the formatted string."""
    done = format_conversations(turns)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.filter("turns", lambda t: t["learned"])["text"], "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))

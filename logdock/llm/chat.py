"""Conversations as training text with a loss mask, in DataFrame functions only.

A turn is written ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed. Each rendered turn is parsed again and compared with its
source; content that would not come back is escaped. The escape puts a tilde
into whatever looks like the opening of a control string (``<|`` becomes
``<~|``, ``<~|`` becomes ``<~~|``), so escaped text never holds one and
removing one tilde restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE, LINE = "<|im_start|>", "<|im_end|>", "<|n|>"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` restores it."""
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(f"{CLOSE}\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns in formatted text, as an array of ``role`` and ``text``.

    A turn ends at its first ``<|im_end|>``. It is null if that is missing or
    if more than a line feed follows.
    """

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, CLOSE, 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        found = F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))
        return F.when(piece == F.concat(body, F.lit(f"{CLOSE}\n")), found)

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are put
    in order of ``turn``, equal ones by role and text, null first. Null roles
    and texts are empty. ``loss_spans`` says where the texts of the assistant
    lie: ``begin`` (from 0) and ``length`` in bytes of the UTF-8 text, one
    span per turn. Rows with a null ``conv_id`` form a conversation of their
    own. Other columns are ignored. The job fails if a turn could not be read
    back as it was.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain_role = F.replace(F.col("role"), F.lit("\n"), F.lit(LINE))
    same = F.array(F.struct("role", "text"))
    safe_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE))
    rendered = source.withColumn("whole", parse_turns(_render(plain_role, F.col("text"))) == same).select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("whole"), plain_role).otherwise(safe_role).alias("safe_role"),
        F.when(F.col("whole"), F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"),
    ).withColumn("piece", _render(F.col("safe_role"), F.col("safe_text")))
    checked = rendered.withColumn(
        "piece", F.when(parse_turns(F.col("piece")) == same, F.col("piece")).otherwise(F.raise_error(F.lit("a turn does not survive formatting")))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ends = F.sum(F.octet_length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = checked.select("conv_id", "role", "piece", F.octet_length("safe_text").cast("long").alias("length"), ends.alias("end"))
    turn = F.struct("end", "piece", "length", (F.col("role") == "assistant").alias("learned"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t.piece), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t.learned),
            lambda t: F.struct((t.end - t.length - len(CLOSE) - 1).alias("begin"), t.length.alias("length")),
        ).alias("loss_spans"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line feed, text
    and line feed of each turn; ``loss_chars`` and ``loss_sha256`` of all text
    under the loss mask, unescaped; and ``formatted_chars``.
    """
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.transform(
        "loss_spans", lambda s: unescape(F.decode(F.substring(F.col("raw"), (s.begin + 1).cast("int"), s.length.cast("int")), "UTF-8"))
    )
    return (
        formatted.withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn("raw", F.col("formatted").cast("binary"))
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )

"""Lines that an earlier document already has, dropped by DataFrame functions only.

Lines travel as hashes. These are dealt to tasks by ranges and sorted by
document and position, so the first occurrence of a line comes first and each
task passes over its lines once. The result is a compressed bitmap of kept
lines per document, from which the text can be cut where it is stored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logdock.session import read_table

#: Lines with fewer characters always stay.
LEAST_CHARS = 10
#: A line's occurrences are dealt to so many groups by document, so that no frequent line fills one task.
SPLITS = 64
_SPACE = " \t\n\x0b\f\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one, which is empty."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Bitmaps of the lines to keep, for each document (``doc_id``, ``text``) that loses any.

    Lines are equal if they are so without white space at their ends and with
    A-Z in lower case. All lines that a document with a smaller ``doc_id`` has
    are dropped; repeats inside the first document stay. ``keep`` has a number
    and 64 bits for each 64 lines of which some are dropped, in order; where
    none is given, all are kept. ``version`` is a hash of the text, which tells
    rows with the same ``doc_id`` apart. Documents without an id lose nothing
    and take nothing from others.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("line", "content"))
    key = F.translate(F.btrim("content", F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    hashed = (
        lines.select("doc_id", "version", "line", key.alias("key"))
        .where(F.length("key") >= least_chars)
        .select("doc_id", "version", "line", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"), F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS)).alias("part"))
    )
    passing = Window.partitionBy("a", "b", "part").orderBy("doc_id", "line").rowsBetween(Window.unboundedPreceding, 0)
    first = hashed.repartitionByRange("a", "b", "part").withColumn("late", F.first("doc_id").over(passing) < F.col("doc_id"))
    # What is first in its part meets the first ones of the other parts; all else is known to go.
    known = first.withColumn("part", F.when(F.col("late"), F.col("part")).otherwise(F.lit(-1)))
    late = known.withColumn("late", F.col("late") | (F.first("doc_id").over(passing) < F.col("doc_id"))).where("late")
    bits = F.expr("bit_or(shiftleft(1L, line % 64))")
    words = late.groupBy("doc_id", "version", F.expr("line div 64").alias("word")).agg(F.bitwise_not(bits).alias("bits"))
    return words.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def _kept(lines: str, keep: str) -> Column:
    """The kept lines of the column ``lines``: whole stretches between the bitmap's words, and single lines inside."""
    lines, words = F.col(lines), F.col(keep)

    def upto(word: Column, k: Column) -> Column:
        begin = F.when(k == 0, F.lit(0)).otherwise((F.get(words, k - 1).word + 1) * 64).cast("int")
        own = (word.word * 64).cast("int")
        mixed = F.filter(F.slice(lines, own + 1, 64), lambda _, i: F.getbit(word.bits, i) == 1)
        return F.concat(F.slice(lines, begin + 1, own - begin), mixed)

    rest = F.slice(lines, ((F.get(words, F.size(words) - 1).word + 1) * 64 + 1).cast("int"), F.size(lines))
    return F.when(words.isNull(), lines).otherwise(F.flatten(F.concat(F.transform(words, upto), F.array(rest))))


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Each document's ``doc_id``, its ``text`` without repeated lines, ``n_lines`` before that, and ``n_dropped``.

    See :func:`keep_bitmaps` for what goes. Null texts become empty; repeated
    rows stay as often as they occur; other columns are ignored.
    """
    whole = docs.select("doc_id", F.xxhash64("text").alias("version"), text_lines(F.col("text")).alias("lines"))
    marked = whole.join(keep_bitmaps(docs, least_chars), ["doc_id", "version"], "left")
    dropped = F.aggregate("keep", F.lit(0).cast("long"), lambda n, word: n + 64 - F.bit_count(word.bits))
    return marked.select(
        "doc_id", F.array_join(_kept("lines", "keep"), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(dropped, F.lit(0).cast("long")).alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the lines of earlier ones, as counts and a hash of what is left."""
    cut = drop_repeated_lines(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

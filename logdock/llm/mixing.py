"""Mixing document sources to target weights.

A source's share of all tokens, raised to an exponent, gives its weight. An
exponent of 1 keeps the natural mix and 0 treats all sources alike; bisection
finds the one that meets a target entropy or keeps within a limit of
repetition. Each source then spends its token budget in passes over blocks of
its documents, every pass in another order, and the last one stops when the
budget is spent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logdock.session import materialize, read_table

#: Blocks per source: a budget is met to about this part of a source's tokens.
BLOCKS = 1024
#: Sources whose totals the driver weighs.
MAX_SOURCES = 1_000_000


def _weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    share = np.where(tokens > 0, tokens / max(tokens.sum(), 1), 0)
    raised = np.where(share > 0, share**exponent, 0)
    return raised / max(raised.sum(), 1e-300)


def _passes(tokens: np.ndarray, exponent: float, budget: int | None) -> np.ndarray:
    """Passes over each source; without a budget, the least frequent source is passed once."""
    rate = np.where(tokens > 0, _weights(tokens, exponent) / np.maximum(tokens, 1), 0)
    return rate * budget if budget is not None else rate / max(rate[rate > 0].min(initial=np.inf), 1e-300)


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 at which ``holds`` is true, if it stays true above it."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def source_passes(tokens: np.ndarray, max_repeats: float | None, entropy: float | None = None, budget: int | None = None) -> np.ndarray:
    """How often each source is to be used, from its tokens.

    With ``entropy`` (in nats), the exponent is the one at which the weights
    have it; otherwise the smallest one that uses no source more than
    ``max_repeats`` times. If even the natural mix misses the target, the
    natural mix is used.
    """

    def spread(exponent: float) -> float:
        w = _weights(tokens, exponent)
        return float(-(w[w > 0] * np.log(w[w > 0])).sum())

    if entropy is not None:
        exponent = _bisect(lambda x: spread(x) <= entropy)
    else:
        exponent = _bisect(lambda x: _passes(tokens, x, budget).max(initial=0) <= max_repeats)
    return _passes(tokens, exponent, budget)


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` mixed by ``source``: each row as often as its source's weight asks for.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Adds ``mix_pass`` (from
    0), ``mix_place`` (place of the row's block in that pass) and
    ``n_tokens`` (words); read in the order of both, the mix holds its weights
    throughout. ``budget`` is the number of tokens to fill; without one, every
    row is used at least once. A null source is a source of its own, and rows
    without words come once. Repeated rows are mixed as separate rows.
    """
    docs = docs.drop("mix_pass", "mix_place", "n_tokens")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))
    # The rows travel whole, so that their columns never meet those made here.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    counted = docs.select(row, "source", words.alias("n_tokens"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).alias("mix_block"))
    blocks = materialize(counted.groupBy("source", "mix_block").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources to mix")
    passes = source_passes(np.array([row.tokens for row in totals], np.float64), max_repeats, entropy, budget)

    # In pass p, block b comes at place (b * turn + p * step) mod BLOCKS: a permutation, as turn is odd.
    def place(of_pass):
        turn = 2 * F.pmod(F.xxhash64("source", of_pass, F.lit(seed)), F.lit(BLOCKS // 2)) + 1
        return F.pmod(F.col("mix_block") * turn + F.xxhash64(of_pass, F.lit(seed)) % BLOCKS, F.lit(BLOCKS))

    spark = docs.sparkSession
    rows = [(row.source, int(p), float((p - int(p)) * row.tokens)) for row, p in zip(totals, np.round(passes, 9).tolist(), strict=True)]
    plan = spark.createDataFrame(rows, "source string, full long, rest double")
    sources = blocks.join(plan, blocks.source.eqNullSafe(plan.source)).select(blocks.source, "mix_block", "tokens", "full", "rest").withColumn("place", place(F.col("full")))
    spent = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    ends = sources.withColumn("spent", spent).groupBy("source").agg(
        F.first("full").alias("full"), F.coalesce(F.max(F.when(F.col("spent") <= F.col("rest"), F.col("place"))), F.lit(-1)).alias("last")
    )
    plan = materialize(ends, "plan").withColumnRenamed("source", "planned")
    joined = counted.join(plan, counted.source.eqNullSafe(F.col("planned")))
    times = F.when(F.col("n_tokens") == 0, 1).otherwise(F.col("full") + (place(F.col("full")) <= F.col("last")).cast("long"))
    used = joined.withColumn("times", times).where("times > 0").withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)))
    return used.select("row.*", "n_tokens", "mix_pass", place(F.col("mix_pass")).alias("mix_place"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` mixed so that small sources count for more, none more than twice."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "n_tokens", "mix_pass", "mix_place")

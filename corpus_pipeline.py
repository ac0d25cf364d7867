"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the source tables, and returns documents again; the last one
returns token pieces with their places in sequences. Every stage's result is
stored as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.minhash import near_duplicates
from logdock.llm.mixing import mix_sources
from logdock.llm.packing import pack_documents
from logdock.llm.repeats import remove_repeats
from logdock.llm.toxicity import toxicity, train
from logdock.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a grammar learned from ``labels`` finds harmless."""
    model = train(docs, read_table(spark, folder, "labels"))
    return toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose shingles overlap by 80 %, that with the smallest id.

    Of rows that repeat the ``doc_id`` of a kept document, one stays. Rows
    without an id all stay.
    """
    surplus = near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    kept = docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionAll(kept.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    # A cut can split a character; what is left of it is no text.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    fresh = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        fresh = fresh.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return fresh.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of small sources up to twice, all others once."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, ids included, in sequences of 4096, with the word tokenizer of TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

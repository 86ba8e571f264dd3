"""Turns raw documents into packed training sequences.

The stages run in order, each on all that the one before kept: low quality is rejected,
one document of each group of near duplicates stays, passages that occur earlier are cut
out, personal data is replaced, and the rest is packed into sequences of equal length.
Every stage's result is written as Parquet to the shared folder, so lost work is redone
from the last written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jaccard_join, jobs, packing, privacy, quality, repeats
from ledgerlens.sources.workspace import fresh_folder


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with ``n_chars`` counted anew where there is one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier."""
    model = quality.train(docs, jobs.table(spark, tables_dir, "labels"))
    return quality.assess(docs, model).where("kept").select(*(F.col(f"`{c}`") for c in docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur earlier."""
    return with_text(docs, repeats.kept_text(repeats.remove_repeats(docs)))


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    return with_text(docs, privacy.replace_private(docs, jobs.surrogate_key()))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in pieces, with the sequence and offset of each."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), jobs.tokenizer("word_bpe_49k.json"), jobs.SEQUENCE_END, jobs.SEQUENCE_LENGTH, keep_ids=True)
    return packing.pack(pieces, jobs.SEQUENCE_LENGTH, packing.group_count(docs))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeats),
    ("private_data", without_private_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; returns the packed pieces."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

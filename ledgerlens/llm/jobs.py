"""Runnable jobs over the text tables of a folder: ``documents.parquet`` and ``labels.parquet``.

Every job takes ``(spark, tables_dir)`` and returns one row per document, or per piece
of a document.  The folder with tokenizer files comes from the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import alignment, byte_bpe, fingerprints, jaccard_join, manifest, ngram_model, packing, privacy, quality, repeats, sharding, token_files, toxicity
from ledgerlens.sources.workspace import fresh_folder

#: Ids that end a document in token files and in packed sequences, and the length of a sequence.
FILE_END, SEQUENCE_END, SEQUENCE_LENGTH = 2, 1, 4096
#: Shards, and the columns whose values each shard keeps close together.
SHARDS, DIMENSIONS = 40, ["lang", "source", "n_chars"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=1)
def surrogate_key() -> bytes:
    """The key of surrogates: ``SURROGATE_KEY``, or one drawn for this process.

    Set the variable where surrogates must agree between runs.
    """
    return os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_join.similar_groups(table(spark, tables_dir, "documents"), size=4, percent=85)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a held-out fifth are not used for training."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets.

    Raises if two values of the corpus would share a surrogate.
    """
    docs = table(spark, tables_dir, "documents")
    if not privacy.collisions(docs, surrogate_key()).isEmpty():
        raise ValueError("two values share a surrogate under this key; choose another SURROGATE_KEY")
    return privacy.replace_private(docs, surrogate_key())


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to a token file in the shared folder and reads it back: place, length and checksum of their ids."""
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path, tokenizer("word_bpe_49k.json"), FILE_END)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the fixed quality rules, and whether each document is kept."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.assess(docs, quality.train(docs, table(spark, tables_dir, "labels"))).drop("text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to curve-ordered shards in the shared folder and reads back where each one is."""
    docs, path = table(spark, tables_dir, "documents"), fresh_folder(spark, "shards")
    sharding.write_shards(docs, path, SHARDS, DIMENSIONS)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharding.read_shards(docs, path).select(
        "doc_id", (F.length(data) + 16).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of a document in sequences of equal length."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE_LENGTH)
    return packing.pack(pieces.drop("ids"), SEQUENCE_LENGTH, packing.group_count(docs))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the bytes they decode to, as hashes."""
    ranks = byte_bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    ids = F.col("ids")
    return byte_bpe.encode(table(spark, tables_dir, "documents"), ranks).select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, and what its proofs say once line feeds are deleted from half of them."""
    docs = table(spark, tables_dir, "documents")
    leaf = lambda text: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, leaf(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf(F.col("text")))
    root, proofs = manifest.build(docs, "source", "doc_id", leaf(F.col("text")), {"doc_id": F.col("doc_id"), "found": tampered})
    checked = manifest.verify(proofs.withColumnsRenamed({"leaf": "original"}).withColumn("leaf", F.col("item.found")), root)
    return checked.select(
        "item.doc_id", F.col("original").alias("leaf"), "subroot", F.lit(root).alias("root"), manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", "verified")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model that learns from all but a held-out seventh."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document, and how usual these overlaps are in all documents."""
    aligned = alignment.align(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    return alignment.score_links(aligned, alignment.link_counts(aligned))

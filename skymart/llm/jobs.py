"""Corpus jobs: each takes a session and a data folder and returns its whole result.

The folder holds ``documents`` (doc_id, text, lang, source) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm import (boilerplate, divergence, language, near_copies, near_vectors, neighbours, packing, personal, pieces, repeats, resampling,
                         secrets, spans)
from skymart.sources.tables import read_table

#: Id that ends every packed document.
END_OF_DOCUMENT = 1


def byte_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> pieces.PieceModel:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def is_held_out() -> F.Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit(docs.filter(~is_held_out()))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, language_model(docs))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def _digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    counts = [spans.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(spans.joined(F.col("base")), 256).alias("base_sha256"),
                        spans.joined(F.col("found")).alias("spans"), *found.columns[3:])


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, their places, and how many only few owners hold."""
    docs = read_table(spark, data_dir, "documents")
    return _digests(secrets.find_secrets(docs), [kind for kind, *_ in secrets.KINDS])


def find_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and their places."""
    return _digests(personal.find_personal(read_table(spark, data_dir, "documents")), personal.KINDS)


def drop_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats over many documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_boilerplate(docs).select("doc_id", "n_lines", "n_dropped", "text")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), byte_ranks(), END_OF_DOCUMENT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are three quarters the same."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of fifty words or more that an earlier one has."""
    return repeats.drop_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_copies_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosines are 0.95 or more."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other embeddings of each one whose id is a multiple of twenty."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and a checksum of the text that they decode to."""
    model = piece_model()
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    decoded = pieces.decode_ids(encoded.withColumn("doc", F.struct("doc_id", "ids")), model, "doc")
    return decoded.select("doc.doc_id", (F.length("doc.ids") / 4).cast("long").alias("n_ids"), F.crc32("doc.ids").alias("ids_crc32"),
                          F.crc32("text").alias("text_crc32"))


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs are like those of the benchmark."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are prose of their language, by counts and by the shares of their characters and words."""
    return divergence.judge(read_table(spark, data_dir, "documents"))

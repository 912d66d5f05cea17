"""A corpus made ready for training: language, boilerplate, near copies, personal data, then packing.

Each stage takes a session, the documents that the stage before it kept, and the data folder. All but the last
return documents with the columns they were given.
"""

from __future__ import annotations

import contextlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart import session
from skymart.llm import boilerplate, jobs, language, near_copies, packing, personal
from skymart.sources.tables import read_table

#: Column with a row's own number inside a stage.
ROW = "__row"
#: Most files whose names are sent to every task, about 20 MB.
MOST_FILES = 100_000
#: Texts less familiar than this are noise or in a language that nobody taught. Held-out labelled documents have 1.2
#: or more and plain prose in their languages 0.85; with a language left out of the teaching, its documents have
#: 0.2 or less in the median and, unless they are short, seldom over 0.6.
LEAST_FAMILIARITY = 0.6


def _resized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with n_chars counted anew."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row that stays the same at every reading: doc_id may be null or repeated.

    It is the row's place in its file, counted on from file to file. Rows that come straight from no file, or from too
    many, are stored with a number instead.
    """
    files = []
    with contextlib.suppress(AnalysisException):
        placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
        files = placed.select("__file").distinct().limit(MOST_FILES + 1).collect()
    if not 0 < len(files) <= MOST_FILES:
        return session.stored(docs.withColumn(ROW, F.monotonically_increasing_id()))
    starts = docs.sparkSession.createDataFrame([(path, number << 40) for number, (path,) in enumerate(sorted(files))], "__file string, __start long")
    return placed.join(F.broadcast(starts), "__file").withColumn(ROW, F.col("__start") + F.col("__place")).drop("__file", "__place", "__start")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled documents teach."""
    return language.keep_identified(docs, jobs.language_model(docs), LEAST_FAMILIARITY)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that a source repeats over its documents; every document stays."""
    return _resized(boilerplate.drop_boilerplate(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies, one row of it if it is repeated."""
    rows = _numbered(docs)
    groups = near_copies.near_copies(rows, ROW).select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return rows.join(first, ROW, "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write over the personal data in every document."""
    return _resized(personal.mask_personal(_numbered(docs), ROW), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, jobs.byte_ranks(), jobs.END_OF_DOCUMENT)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate_lines),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages, each written as Parquet in the warehouse, and return the packed pieces."""
    folder = session.new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

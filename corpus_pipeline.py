"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept. All but the last return the columns of
`documents`; the last returns the place of each piece of a document in a sequence.
`run` writes each stage's result to the session's shared work folder and reads it
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import benchmark_leaks, near_copies, packing, passages, quality_model
from starloom.llm.groups import sent_if_few
from starloom.llm.jobs import vocabulary
from starloom.session import new_work_dir
from starloom.sources.parquet import read_table


def accepted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier, trained on `labels`, rejects."""
    weights = quality_model.train(docs, read_table(spark, folder, "labels"))
    return quality_model.score(docs, weights, "_score").filter(F.col("_score") >= quality_model.ACCEPTED).drop("_score")


def one_of_each_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the least doc_id, of each class of near copies.

    Rows without a doc_id stay. An id that several texts share stays if any of them does."""
    classes = near_copies.near_copy_classes(docs, new_work_dir(spark, "near-copies")).filter("doc_id is not null")
    ids = classes.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("class_id")).alias("kept"), F.count(F.lit(1)).alias("rows"))
    path = new_work_dir(spark, "kept-ids")
    ids.filter("not kept or rows > 1").write.parquet(path)
    ids = spark.read.parquet(path)
    gone, repeated = ids.filter("not kept").select("doc_id"), ids.filter("kept").select("doc_id")
    docs = docs.join(sent_if_few(gone), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return docs
    repeated = sent_if_few(repeated)
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(again).select(*docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    found = passages.shared_passages(docs, new_work_dir(spark, "passages"))
    columns = dict(docs.dtypes)
    docs = passages.without_passages(docs, found)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(columns["n_chars"]))
    return docs.select(*columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item. Items of a few words are everyday
    language, which says nothing about where a document is from, so they don't count."""
    path = new_work_dir(spark, "leaks")
    benchmark_leaks.find_leaks(docs, read_table(spark, folder, "benchmark"), benchmark_leaks.MIN_LENGTH).select("doc_id").distinct().write.parquet(path)
    return docs.join(sent_if_few(spark.read.parquet(path)), "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 4,096."""
    return packing.packed_documents(docs, new_work_dir(spark, "packing"), vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", accepted_documents),
    ("near_copies", one_of_each_copy),
    ("passages", without_shared_passages),
    ("benchmark", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"stage-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

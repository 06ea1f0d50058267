"""The corpus jobs as functions of (session, folder with the tables).

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality), `pages` (page_id, url, html) and `benchmark` (item_id, text). The
operators behind the jobs take any DataFrame with the columns they name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.parquet import read_table
from . import benchmark_leaks, language, near_copies, packing, page_text, passages, quality_model, shingle_join, text_rules, token_counts, token_store


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a compressed store in ascending order of
    doc_id, read it back, and return each document's place, length and checksum."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_store.token_digests(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 4,096, as few as can be."""
    return packing.packed_documents(read_table(spark, folder, "documents"), new_work_dir(spark, "packing"),
                                    vocabulary("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by a classifier trained on the labelled rows
    that are not held out; `predicted` is 1 from a score of 0.3 on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    weights = quality_model.train(docs, labels.filter(~_held_out()))
    scored = quality_model.score(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= quality_model.ACCEPTED).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language by a model of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.filter(~_held_out()), new_work_dir(spark, "words"))
    return language.identify(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether the rules keep it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    judged = text_rules.judge(docs, labels, new_work_dir(spark, "rules"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "path_length")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document under a unigram vocabulary."""
    pieces = token_counts.ranked_vocabulary(vocabulary("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), pieces)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, also with a few characters changed."""
    return benchmark_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents"), new_work_dir(spark, "near-copies"))


def shingle_links(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, by links between texts with 80% of their shingles in common."""
    return shingle_join.shingle_links(read_table(spark, folder, "documents"), new_work_dir(spark, "shingle-links"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, also with changed words."""
    return passages.shared_passages(read_table(spark, folder, "documents"), new_work_dir(spark, "passages"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_text.main_texts(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

"""Corpus jobs over the tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm import extraction, filter_audit, language, lines, mixing, near_duplicates, neighbours, packing, quality, rules, toxicity, warc
from lockstep.llm.linking import store
from lockstep.plans.common import load
from lockstep.session import run_folder


def fold(folds: int, id_column: str = "doc_id") -> Column:
    """A fixed fold number per document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def learn_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model from the documents outside fold 0; those labelled good are the trusted ones."""
    return quality.fit(docs.filter(fold(5) != 0), labels.filter("quality = 1").filter(fold(5) != 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; fold 0 is held out from learning. Rejected below 0.3."""
    docs = load(spark, data_dir, "documents")
    scored = quality.score(docs, learn_quality(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mixture whose sources weigh 1, 2, 3, repeating."""
    mixed = mixing.mix_sources(load(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 4096 tokens, a row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(load(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents after removal of lines that repeat, exactly or nearly, elsewhere in the corpus."""
    return lines.drop_repeated_lines(load(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of exact and near copies it belongs to."""
    return near_duplicates.near_duplicate_classes(load(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, data_dir, "pages")
    return extraction.extract(pages, extraction.fit(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is held out from learning."""
    docs = load(spark, data_dir, "documents")
    model = language.learn(docs.filter(fold(4) != 2))
    return language.identify(docs, model).select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to WARC archives, as read back from them."""
    folder = run_folder(spark, "archives")
    files = store(warc.write_archives(load(spark, data_dir, "pages"), folder), "archive-files")
    header = lambda name: F.col("headers")[name]
    return warc.read_archives(files).filter("gap is null").select(
        header("page-id").cast("long").alias("page_id"), header("payload-length").cast("long").alias("payload_bytes"),
        F.substring_index(header("warc-payload-digest"), ":", -1).alias("payload_digest"), header("warc-type").alias("record_type"),
        header("refers-to-page-id").cast("long").alias("refers_to"))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the base rules and the learned cut-offs of its language."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = store(rules.measure(load(spark, data_dir, "documents")).withColumn("base_failed", base), "text-counts")
    good = load(spark, data_dir, "labels").filter("quality = 1")
    judged = rules.apply_cutoffs(measured, rules.choose_cutoffs(measured.filter("not base_failed"), good))
    return judged.select("doc_id", *rules.COUNTS, "base_failed", (~F.col("base_failed") & F.col("passes")).alias("kept"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, disguised words included; fold 2 of 4 is held out from learning. Toxic from 0.3."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.fit(docs.filter(fold(4) != 2), load(spark, data_dir, "labels"), corpus=docs)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of each of their 120 orders.

    A: under 50 words; B: fewer than 65% distinct words; C: over 5% capitals; D: symbols of ``#$%&*|``; E: a copy of a text with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, data_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), "text")
    rows = store(filter_audit.measure_texts(docs).select(
        "doc_id", "part", "digest", F.expr("n_words < 50").alias("short"), F.expr("100 * n_distinct_words < 65 * n_words").alias("repetitive"),
        F.expr("100 * n_capitals > 5 * n_chars").alias("shouting"), F.expr("n_symbols > 0").alias("symbols")), "text-faults")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = load(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(firsts, ["digest", "doc_id"], "left").join(labels, "doc_id", "left").withColumn("copy", F.col("first").isNull() & F.col("doc_id").isNotNull())
    return filter_audit.audit_filters(rows, {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copy"}, "part",
                                      {"good_lost": "good", "toxic_lost": "toxic"})

"""From raw documents to packed training sequences, in stages that each read the last one's table.

Low-quality documents go first, then repeated lines, then near copies of documents; what is left is mixed
to target weights by source and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockstep.llm import lines, mixing, near_duplicates, packing, quality, queries
from lockstep.llm.linking import store
from lockstep.plans.common import load


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.3 for quality. Rows without an id are scored like any other."""
    model = queries.learn_quality(docs, load(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, at_least=0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat elsewhere, and documents of which nothing is left."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of exact and near copies."""
    return near_duplicates.keep_first_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, drop or cut documents so that sources come near their target weights."""
    return mixing.mixed_documents(mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences; a row per piece, with its token ids."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, each written as Parquet and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs

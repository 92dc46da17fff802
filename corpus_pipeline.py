"""Corpus preparation end to end: from raw documents to packed training sequences.

Each stage reads the table that the stage before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from themescope.llm.classifier import quality_scores
from themescope.llm.jaccard_join import ngram_components
from themescope.llm.packing import pack_documents
from themescope.llm.quality_rules import quality_verdicts
from themescope.llm.token_counts import token_counts
from themescope.session import cut_lineage


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the folder's labels, does not reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    kept = quality_scores(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and lie in their language's perplexity band."""
    kept = quality_verdicts(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    kept = ngram_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(token_counts(docs, vocabulary))


STAGES = [
    ("quality classifier", drop_low_scores),
    ("quality rules", drop_rule_breakers),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The corpus jobs over a folder of tables, with the parameters used in production.

Each takes a session and a folder that holds ``<table>.parquet``. Tokenizer files are
looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from themescope.llm.bpe import decode_ids, encode_texts, id_digests
from themescope.llm.classifier import quality_scores
from themescope.llm.jaccard_join import ngram_components
from themescope.llm.lexical_search import best_documents
from themescope.llm.middle_filling import fill_in_middle, output_digests
from themescope.llm.packing import pack_documents
from themescope.llm.quality_rules import quality_verdicts
from themescope.llm.sentence_pieces import decode_pieces, encode_pieces
from themescope.llm.token_counts import token_counts
from themescope.llm.token_files import token_file_index, write_token_file
from themescope.llm.vector_groups import similar_vectors
from themescope.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    return quality_verdicts(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 512 to 8,192 tokens."""
    return pack_documents(token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return ngram_components(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as a token file and returns its index, read back."""
    path = work_dir(spark, "token-file")
    write_token_file(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_file_index(spark, path)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = _tokenizer("byte_bpe_50k.json")
    return id_digests(decode_ids(encode_texts(_table(spark, folder, "documents"), path), path))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality score of every document."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    path = _tokenizer("piece_bpe_32k.model")
    return id_digests(decode_pieces(encode_pieces(_table(spark, folder, "documents"), path), path))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document cut in three with its middle moved to the end."""
    return output_digests(fill_in_middle(_table(spark, folder, "documents")))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))

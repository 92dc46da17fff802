"""Token counts of texts, without keeping their tokens.

Distinct words wait as ragged numpy arrays and merge in step: in every round
each word applies its own lowest-ranked pair. What survives is counted, and a
text's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.llm.bpe import share_vocabulary, text_groups, worker_encoder


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            for first, texts in text_groups(batch.column(0)):
                kept = [batch.column(k).slice(first, len(texts)) for k in range(1, batch.num_columns)]
                counts = pa.array(encoder.count(texts).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*kept, counts], [*batch.schema.names[1:], "n_tokens"])

    return run


def token_counts(
    docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 512
) -> DataFrame:
    """``id_column, n_bytes, n_tokens, over_limit`` of every text.

    Sizes are of the UTF-8 text; a null text counts as empty. Special strings
    inside a text count as one token; none are added. ``over_limit`` marks texts of
    more than ``limit`` tokens.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.select(
        F.col(text_column).alias("text"),
        F.col(id_column).cast("long").alias("doc"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return rows.mapInArrow(_count(shared), "doc long, n_bytes long, n_tokens long").select(
        F.col("doc").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )

"""Shared classifier utilities: fold assignment, bounded sampling of labelled texts, and the sigmoid function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from tillhouse.llm.batches import text_or_empty

MAX_TRAINING_ROWS = 20_000


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most `max_rows` rows of `doc_id`, `label` and full `text`, using a seeded hash of the id.

    `labels` has the columns `doc_id` and `label`. Null ids and labels other than 0 and 1 are ignored. Labels are
    deduplicated, and a document with both labels appears once per label. If several documents share an id, the
    lexicographically smallest text is used.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("label").cast("int")).distinct()
    sampled_labels = valid_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id", "label"
    ).limit(max_rows)
    # Safe to broadcast because the sample is limited to `max_rows`.
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(
        F.min(text_or_empty("text")).alias("text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)

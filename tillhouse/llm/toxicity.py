"""Score texts for toxicity with a bag-of-subwords classifier.

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged and fed to a linear
softmax layer, and both are trained jointly (Joulin et al., "Bag of tricks for efficient text classification",
EACL 2017). A misspelt word keeps most of its n-grams, so it is recognised even if absent from the training data.

The vocabulary is pruned to the n-grams that discriminate between the labels. This bounds the model size and keeps
a few abusive words from being averaged out in a long text.
"""

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, log, when

from tillhouse.llm.batches import Batches, rebatch_by_bytes, map_batches, to_utf8_bytes
from tillhouse.llm.training import MAX_TRAINING_ROWS, sample_labelled_texts
from tillhouse.sources.scratch import materialize, scratch_scope

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 22
MAX_VOCABULARY = 4_096
# Minimum G statistic for selecting an n-gram; about one in ten thousand reaches it by chance. A common n-gram
# selected by chance dilutes the mean embedding of every long text.
MIN_EVIDENCE = 15.0
# Roughly the n-gram count of one long word, so a known word has a large effect and an isolated n-gram a small one.
NEUTRAL_COUNT = 32

_BATCH_TEXTS = 128
_LEARNING_RATE = 0.1
_DAMPING = 1e-4
_CHUNK_BYTES = 256 << 10
# Odd hash multiplier close to 2 ** 32 divided by the golden ratio.
_MIXER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Bags:
    """Sparse bags of n-grams: text i owns the next `lengths[i]` entries of `rows` (vocabulary indices) and `counts`.

    Every bag also contains row 0, representing the rest of its text, with count `NEUTRAL_COUNT`, so no bag is empty.
    """

    lengths: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @functools.cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each bag."""
        return np.cumsum(self.lengths) - self.lengths

    @functools.cached_property
    def shares(self) -> np.ndarray:
        """Each entry's weight in the mean of its bag."""
        return (
            self.counts
            / np.repeat(np.add.reduceat(self.counts, self.starts), self.lengths)
        ).astype(np.float32)

    def take(self, text_indices: np.ndarray) -> "Bags":
        """Return the bags of the texts at the given indices."""
        lengths = self.lengths[text_indices]
        entries = np.repeat(
            self.starts[text_indices] - np.cumsum(lengths) + lengths, lengths
        ) + np.arange(lengths.sum())
        return Bags(lengths, self.rows[entries], self.counts[entries])

    def means(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean embedding of each bag."""
        return np.add.reduceat(
            embeddings[self.rows] * self.shares[:, None], self.starts
        )


class Vocabulary:
    """A mapping from the selected n-gram hash buckets to embedding rows, numbered from 1."""

    def __init__(self, buckets: np.ndarray):
        self._size = len(buckets) + 1
        self._row_of = np.zeros(2**BUCKET_BITS, np.min_scalar_type(self._size))
        self._row_of[buckets] = np.arange(1, self._size)

    def bags(self, texts: pa.Array) -> Bags:
        """Convert UTF-8 encoded texts to bags of n-grams."""
        code_points, text_ends = _to_normalised_code_points(texts)
        entries = [np.arange(len(texts)) * self._size]
        for offsets, buckets in _hash_ngrams(code_points):
            rows = self._row_of[buckets]
            in_vocab = np.flatnonzero(rows)
            entries.append(
                text_ends.searchsorted(offsets[in_vocab], "right") * self._size
                + rows[in_vocab]
            )
        entries, counts = np.unique(np.concatenate(entries), return_counts=True)
        text_indices, rows = np.divmod(entries, self._size)
        return Bags(
            np.bincount(text_indices), rows, np.where(rows == 0, NEUTRAL_COUNT, counts)
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: the vocabulary's `buckets`, their `embeddings`, and the softmax layer's `weights`."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = MAX_TRAINING_ROWS,
        max_vocabulary: int = MAX_VOCABULARY,
        dimensions: int = 8,
        steps: int = 600,
        seed: int = 0,
    ) -> "SubwordClassifier":
        """Train on the full text of at most `max_rows` labelled documents; see `sample_labelled_texts`.

        Executors count the n-grams and build the bags. Only the bags, of at most `max_vocabulary` entries each,
        are collected for training. With no labels every score is 0.5; with a single class, all scores skew towards it.
        """
        with scratch_scope(docs.sparkSession):
            sample_df = materialize(
                sample_labelled_texts(docs, labels, max_rows, seed).withColumn(
                    "text", to_utf8_bytes("text")
                )
            )
            buckets = _select_informative_buckets(sample_df, max_vocabulary)
            bags, targets = _collect_ngram_bags(sample_df, buckets)
        return cls(
            buckets, *_train(bags, targets, len(buckets) + 1, dimensions, steps, seed)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1 based only on its full `text`.

        A null or empty text gets the same score as any text with no in-vocabulary n-grams. No shuffle is required.
        """

        def score_partition(batches: Batches) -> Batches:
            vocabulary = Vocabulary(self.buckets)
            for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
                scores = _softmax(
                    vocabulary.bags(chunk["text"]).means(self.embeddings) @ self.weights
                )[:, 1]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": scores.astype(np.float64)}
                )

        texts_df = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text"))
        return map_batches(texts_df, score_partition, "doc_id long, score double")


@functools.cache
def _case_fold_table() -> np.ndarray:
    """Map each code point below 2 ** 17 to lower case, or to 0 for whitespace, punctuation and control characters."""
    characters = map(chr, range(2**17))
    return np.array(
        [
            0 if unicodedata.category(c)[0] in "CPZ" else ord(c.lower()[0])
            for c in characters
        ],
        np.uint32,
    )


def _to_normalised_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points with a zero on both sides of each text, and each trailing zero's offset."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer(f" {' '.join(decoded)} ".encode("utf-32-le"), "<u4")
    return _case_fold_table().take(code_points, mode="wrap"), np.cumsum(
        [len(text) + 1 for text in decoded]
    )


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the offsets and hash buckets of the n-grams within words, in chunks of bounded size.

    An n-gram may begin or end with the zero marking a word boundary, which distinguishes prefixes and suffixes.
    """
    for start in range(0, len(code_points), 2 * _CHUNK_BYTES):
        window = code_points[start : start + 2 * _CHUNK_BYTES + LONGEST - 1]
        is_word_char = window != 0
        hashes = ((window[:-1] + np.uint32(1)) * _MIXER ^ window[1:]) * _MIXER
        in_word = np.arange(len(hashes)) < 2 * _CHUNK_BYTES
        for length in range(SHORTEST, LONGEST + 1):
            hashes = (hashes[:-1] ^ window[length - 1 :]) * _MIXER
            in_word = in_word[:-1] & is_word_char[length - 2 : -1]
            offsets = np.flatnonzero(in_word)
            yield offsets + start, hashes[offsets] >> np.uint32(32 - BUCKET_BITS)


def _select_informative_buckets(sample_df: DataFrame, limit: int) -> np.ndarray:
    """Use the G-test to select up to `limit` n-gram buckets whose presence is most informative about the label."""

    def count_document_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            code_points, text_ends = _to_normalised_code_points(chunk["text"])
            text_keys = np.repeat(
                np.arange(len(chunk)) << BUCKET_BITS, np.diff(text_ends, prepend=0)
            )
            pairs = _distinct(
                [
                    _distinct([text_keys[offsets] | buckets])
                    for offsets, buckets in _hash_ngrams(code_points)
                ]
            )
            label = chunk["label"].to_numpy()[pairs >> BUCKET_BITS]
            np.add.at(counts, 2 * (pairs % 2**BUCKET_BITS) + label, np.int32(1))
        seen = np.flatnonzero(counts.view(np.int64))
        yield pa.record_batch(
            {"bucket": seen, "in_0": counts[2 * seen], "in_1": counts[2 * seen + 1]}
        )

    n_0, n_1 = sample_df.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    counts = map_batches(
        sample_df.select("label", "text"),
        count_document_frequencies,
        "bucket long, in_0 int, in_1 int",
    )
    doc_freq_0 = F.sum("in_0")
    doc_freq_1 = F.sum("in_1")
    g_statistic = 2 * (
        _log_likelihood(doc_freq_0, doc_freq_1)
        + _log_likelihood(n_0 - doc_freq_0, n_1 - doc_freq_1)
    )
    g_statistic -= 2 * _log_likelihood(lit(n_0), lit(n_1))
    significant_df = (
        counts.groupBy("bucket")
        .agg(g_statistic.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )
    return np.array(
        [
            row.bucket
            for row in significant_df.orderBy(desc("evidence"), "bucket").take(limit)
        ],
        np.int64,
    )


def _distinct(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[np.diff(values, prepend=-1) != 0]


def _log_likelihood(*counts: Column) -> Column:
    """Return the log-likelihood of the counts under their empirical distribution."""
    return sum(
        when(count > 0, count * log(count / sum(counts))).otherwise(0)
        for count in counts
    )


def _collect_ngram_bags(
    sample_df: DataFrame, buckets: np.ndarray
) -> tuple[Bags, np.ndarray]:
    def to_bags(batches: Batches) -> Batches:
        vocabulary = Vocabulary(buckets)
        for chunk in rebatch_by_bytes(batches, "text", _CHUNK_BYTES):
            bags = vocabulary.bags(chunk["text"])
            offsets = np.append(bags.starts, len(bags.rows)).astype(np.int32)
            rows = pa.ListArray.from_arrays(offsets, bags.rows.astype(np.int32))
            counts = pa.ListArray.from_arrays(offsets, bags.counts.astype(np.int32))
            yield chunk.drop_columns("text").append_column("rows", rows).append_column(
                "counts", counts
            )

    schema = (
        f"{sample_df.drop('text').schema.toDDL()}, rows array<int>, counts array<int>"
    )
    table = (
        map_batches(sample_df, to_bags, schema)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    rows, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("rows", "counts")
    )
    return (
        Bags(pc.list_value_length(table["rows"]).to_numpy(), rows, counts),
        table["label"].to_numpy(),
    )


def _train(
    bags: Bags, targets: np.ndarray, n_rows: int, dimensions: int, steps: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Jointly fit the embeddings and weights by minimising cross-entropy with mini-batch Adam."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((n_rows, dimensions), np.float32)
    weights = rng.normal(size=(dimensions, 2)).astype(np.float32)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in (embeddings, weights)
    ]
    for step in range(1, steps + 1 if len(targets) else 0):
        batch_indices = rng.integers(len(targets), size=_BATCH_TEXTS)
        batch = bags.take(batch_indices)
        hidden = batch.means(embeddings)
        errors = (
            _softmax(hidden @ weights)
            - np.eye(2, dtype=np.float32)[targets[batch_indices]]
        ) / len(batch_indices)
        # The two classes' errors sum to zero, so every embedding's gradient is a multiple of the same vector.
        gradient_scales = np.bincount(
            batch.rows, batch.shares * np.repeat(errors[:, 1], batch.lengths), n_rows
        )
        gradients = (
            np.outer(gradient_scales, weights[:, 1] - weights[:, 0]),
            hidden.T @ errors,
        )

        lr = _LEARNING_RATE * (1 - step / (steps + 1))
        for parameter, gradient, (first_moment, second_moment) in zip(
            (embeddings, weights), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + _DAMPING)
            )
    return embeddings, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

"""Exact text deduplication that shuffles only candidate duplicates.

1. Each partition hashes its texts to short fingerprints and sends them to the owner of each fingerprint range,
   sorted and Golomb-coded, at two or three bytes per document.
2. Each owner responds to every message with a bitmap of the fingerprints it received more than once.
3. Each partition reads its responses and rules out texts with a unique fingerprint. Only the remaining
   candidates are shuffled and compared byte by byte.

Fingerprints are deduplicated locally before they are sent, so large duplicate groups do not skew any owner.
Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems" (IEEE Big Data 2013).
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    lower,
    max_by,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.columns import quoted_column_names, unique_column_name
from tillhouse.llm import golomb, storage
from tillhouse.llm.batches import Batches, map_batches, to_utf8_bytes
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import materialize, create_scratch_dir

# About one in 2 ** PRECISION_BITS unique texts is a false-positive candidate.
PRECISION_BITS = 10
FINGERPRINTS_PER_TASK = 4_000_000
_TEXTS_PER_BATCH = 1_000

_MESSAGE_SCHEMA = "sender int, owner int, run int, code binary, repeated binary"
_RESPONSE_SCHEMA = "sender int, owner int, run int, duplicates binary"


def find_duplicate_groups(
    docs_df: DataFrame, *, precision_bits: int = PRECISION_BITS
) -> DataFrame:
    """Group documents with identical `text` after ASCII lowercasing, marking each group's largest `doc_id` as kept.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` of the normalized text.
    Null text is treated as empty, and null IDs sort first. Rows with a duplicate ID each count toward their group's
    size, and are all `kept` if that ID is. Other columns are ignored.
    """
    annotated_df, info_col = _with_duplicate_info(
        docs_df.select("doc_id", "text"), precision_bits
    )
    info_df = materialize(annotated_df.select("doc_id", f"{info_col}.*"))
    is_unique = col("suspect").isNull()
    unique_df = info_df.filter(is_unique).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )

    candidates_df = info_df.filter(~is_unique)
    groups_df = candidates_df.groupBy("sha256", "suspect").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("size")
    )
    # Groups are formed on the full text but joined back on the digest, so fail on a hash collision.
    checked_size = when(count("*") == 1, F.max("size")).otherwise(
        raise_error("two texts share a SHA-256 digest")
    )
    lookup_df = groups_df.groupBy("sha256").agg(
        F.max("keep_id").alias("keep_id"), checked_size.alias("group_size")
    )
    joined_df = lookup_join(
        candidates_df.drop("suspect"),
        materialize(lookup_df),
        ["sha256"],
        spread_by="doc_id",
    )

    return joined_df.unionByName(unique_df.drop("suspect")).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_duplicates(
    docs_df: DataFrame, *, precision_bits: int = PRECISION_BITS
) -> DataFrame:
    """Keep exactly one row per group found by `find_duplicate_groups`, with all columns unchanged.

    The row with the largest `doc_id` is kept, with ties broken by the largest text.
    """
    annotated_df, info_col = _with_duplicate_info(docs_df, precision_bits)
    # Materialize so both branches of the union see the same set of candidates.
    annotated_df = materialize(
        annotated_df.withColumn(info_col, col(info_col)["suspect"])
    )
    unique_df = annotated_df.filter(col(info_col).isNull()).drop(info_col)
    row_to_keep = max_by(
        struct(*quoted_column_names(docs_df)), struct("doc_id", "text")
    ).alias("row")
    return unique_df.union(
        annotated_df.filter(col(info_col).isNotNull())
        .groupBy(info_col)
        .agg(row_to_keep)
        .select("row.*")
    )


@dataclass(frozen=True)
class Exchange:
    """A fingerprint exchange. Each of the `owners` handles a range of `span` values; `folder` stores the messages."""

    owners: int
    span: int
    folder: str

    def fingerprints(self, normalized_texts: list[bytes]) -> np.ndarray:
        """Compute the fingerprint of each normalized text."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, normalized_texts),
            np.uint64,
            len(normalized_texts),
        )
        return (hashes % np.uint64(self.owners * self.span)).astype(np.int64)

    def send(self, batches: Batches) -> Batches:
        """Yield a partition's messages. The `repeated` bitmap flags local duplicates and is not sent to owners."""
        for run, (sender, fingerprints) in enumerate(self._runs(batches)):
            distinct, counts = np.unique(fingerprints, return_counts=True)
            owners, offsets = np.unique(distinct // self.span, return_index=True)
            yield pa.record_batch(
                {
                    "sender": np.full(len(owners), sender, np.int32),
                    "owner": owners.astype(np.int32),
                    "run": np.full(len(owners), run, np.int32),
                    "code": [
                        golomb.encode(chunk)
                        for chunk in np.split(distinct % self.span, offsets[1:])
                    ],
                    "repeated": [
                        np.packbits(chunk).tobytes()
                        for chunk in np.split(counts > 1, offsets[1:])
                    ],
                }
            )

    @staticmethod
    def answer(messages: pa.Table) -> pa.Table:
        """Return a bitmap of duplicate fingerprints for each message an owner received."""
        chunks = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
        _, inverse_indices, counts = np.unique(
            np.concatenate(chunks), return_inverse=True, return_counts=True
        )
        bitmaps = np.split(
            counts[inverse_indices] > 1,
            np.cumsum([len(chunk) for chunk in chunks])[:-1],
        )
        duplicates = pa.array([np.packbits(bitmap).tobytes() for bitmap in bitmaps])
        return messages.select(["sender", "owner", "run"]).append_column(
            "duplicates", duplicates
        )

    def cleared(self, sender: int) -> np.ndarray:
        """Return the globally unique fingerprints sent by a partition, in sorted order."""
        responses = {
            (row["owner"], row["run"]): row["duplicates"]
            for row in self._mail("answers", sender)
        }
        unique_chunks = [np.empty(0, np.int64)]
        for message in self._mail("messages", sender):
            fingerprints = golomb.decode(message["code"]) + message["owner"] * self.span
            bitmaps = (message["repeated"], responses[message["owner"], message["run"]])
            duplicate_bitmap = np.bitwise_or(
                *(np.frombuffer(bitmap, np.uint8) for bitmap in bitmaps)
            )
            unique_chunks.append(
                fingerprints[
                    np.unpackbits(duplicate_bitmap, count=len(fingerprints)) == 0
                ]
            )
        return np.sort(np.concatenate(unique_chunks))

    def finding(self, sender: Column, text: Column) -> Column:
        """Return a struct of the normalized text's `sha256` and the text as `suspect` (null if known to be unique).

        A row that changed partitions after its fingerprint was sent is not in the unique set, so it stays a candidate.
        """

        @arrow_udf("sha256 binary, suspect binary")
        def flag_candidates(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            known_unique = None
            for senders, texts in batches:
                known_unique = (
                    self.cleared(senders[0].as_py())
                    if known_unique is None
                    else known_unique
                )
                digests, candidates = [], []
                for normalized_texts in _normalise_texts(texts):
                    fingerprints = self.fingerprints(normalized_texts)
                    is_unique = known_unique.searchsorted(
                        fingerprints, "right"
                    ) > known_unique.searchsorted(fingerprints)
                    digests += [
                        hashlib.sha256(text).digest() for text in normalized_texts
                    ]
                    candidates.append(
                        pa.array(normalized_texts, pa.binary(), mask=is_unique)
                    )
                yield pa.StructArray.from_arrays(
                    [pa.array(digests), pa.concat_arrays(candidates)],
                    ["sha256", "suspect"],
                )

        return flag_candidates(sender, text)

    def _runs(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        buffer, n_buffered = [], 0
        for batch in batches:
            sender = batch["sender"][0].as_py()
            buffer += map(self.fingerprints, _normalise_texts(batch["text"]))
            n_buffered += len(batch)
            if n_buffered >= FINGERPRINTS_PER_TASK:
                yield sender, np.concatenate(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield sender, np.concatenate(buffer)

    def _mail(self, subdir: str, sender: int) -> list[dict]:
        arrow_fs, partition_dir = storage.resolve_filesystem(
            f"{self.folder}/{subdir}/sender={sender}"
        )
        listing = arrow_fs.get_file_info(
            fs.FileSelector(partition_dir, allow_not_found=True)
        )
        files = (
            pq.ParquetFile(info.path, filesystem=arrow_fs)
            for info in listing
            if info.extension == "parquet"
        )
        return [
            row for file in files for row in file.read(use_threads=False).to_pylist()
        ]


def _normalise_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield lowercased texts in small batches. `bytes.lower` only affects ASCII A to Z."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        yield [
            text.lower() for text in texts[start : start + _TEXTS_PER_BATCH].to_pylist()
        ]


def _with_duplicate_info(
    docs_df: DataFrame, precision_bits: int
) -> tuple[DataFrame, str]:
    """Run the exchange and return the documents with an added `Exchange.finding` column, plus that column's name."""
    spark = docs_df.sparkSession
    n_docs = docs_df.count()
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_docs / FINGERPRINTS_PER_TASK)
    )
    scratch_dir = filesystem.qualify_path(spark, create_scratch_dir(spark, "exchange"))
    exchange = Exchange(
        n_partitions, (n_docs << precision_bits) // n_partitions + 1, scratch_dir
    )

    # Fewer, larger sender partitions produce longer messages, which compress better.
    sender_col = unique_column_name(docs_df, "sender")
    info_col = unique_column_name(docs_df, "finding")
    coalesced_df = docs_df.coalesce(n_partitions).withColumn(
        sender_col, spark_partition_id()
    )
    messages_df = map_batches(
        coalesced_df.select(col(sender_col).alias("sender"), to_utf8_bytes("text")),
        exchange.send,
        _MESSAGE_SCHEMA,
    )
    messages_df.write.partitionBy("sender").parquet(f"{scratch_dir}/messages")

    requests_df = (
        spark.read.schema(_MESSAGE_SCHEMA)
        .parquet(f"{scratch_dir}/messages")
        .drop("repeated")
    )
    responses_df = (
        requests_df.repartitionById(n_partitions, "owner")
        .groupBy("owner")
        .applyInArrow(exchange.answer, _RESPONSE_SCHEMA)
    )
    responses_df.hint("rebalance", "sender").write.partitionBy("sender").parquet(
        f"{scratch_dir}/answers"
    )
    return (
        coalesced_df.withColumn(
            info_col, exchange.finding(col(sender_col), to_utf8_bytes("text"))
        ).drop(sender_col),
        info_col,
    )

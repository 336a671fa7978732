"""Store a corpus as token ids, so that each document can be decompressed and read independently.

A corpus is a folder of seekable Zstandard files with one frame per document, and a Parquet `manifest` with one
row per file. Token ids take two bytes if the vocabulary fits, otherwise four. Each file also records its token
dtype and document ids in its own metadata. The manifest is written last, so it marks the corpus as complete.
"""

import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.errors import IncompleteTableError
from tillhouse.llm import storage, tokens
from tillhouse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    rows_of,
    to_batches,
    to_utf8_bytes,
)
from tillhouse.llm.seekable import FrameReader, FrameWriter
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import ordered_window, running_sum
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import materialize_with_count

DOCS_PER_FILE = 100_000

_FILE_SCHEMA = pa.schema(
    [("file", pa.string()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class TokenCorpus:
    """Reader for a stored corpus. Documents have the columns `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus, and `ids` holds little-endian 32-bit token ids.
    """

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per `file` with its `n_tokens`, ordered `doc_ids` and the `start` of its first document."""
        if not filesystem.exists(self.spark, f"{self.folder}/manifest/_SUCCESS"):
            raise IncompleteTableError(f"{self.folder} holds no finished corpus")
        return self.spark.read.schema(
            from_arrow_schema(_FILE_SCHEMA).add("start", "long")
        ).parquet(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Read all documents."""
        return self._decode(
            self.manifest().select(
                "file", "start", lit(None).cast("array<int>").alias("frames")
            )
        )

    def fetch(self, requested_ids: DataFrame) -> DataFrame:
        """Read each document whose `doc_id` is in `requested_ids` once. Unknown and null ids are ignored."""
        doc_locations = self.manifest().select(
            "file", "start", posexplode("doc_ids").alias("frame", "doc_id")
        )
        matched = lookup_join(
            doc_locations,
            requested_ids.select("doc_id").distinct(),
            ["doc_id"],
            "left_semi",
            spread_by="frame",
        )
        # collect_list is safe because the number of frames per file is bounded.
        return self._decode(
            matched.groupBy("file", "start").agg(
                sort_array(collect_list("frame")).alias("frames")
            )
        )

    def _decode(self, files: DataFrame) -> DataFrame:
        folder = filesystem.qualify_path(self.spark, self.folder)

        def decode_partition(batches: Batches) -> Batches:
            for file_name, start, frames in itertools.chain.from_iterable(
                map(rows_of, batches)
            ):
                documents = _read_file(f"{folder}/{file_name}", start, frames)
                yield from to_batches(
                    documents, _DOCUMENT_SCHEMA, lambda document: len(document[3])
                )

        return map_batches(
            files.repartition(get_shuffle_partitions(self.spark)),
            decode_partition,
            from_arrow_schema(_DOCUMENT_SCHEMA),
        )


def write_corpus(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    docs_per_file: int = DOCS_PER_FILE,
    level: int = 3,
) -> TokenCorpus:
    """Tokenise each `text`, append `end_id`, and write the documents to an empty folder by ascending `doc_id`.

    Texts are range-partitioned by id in a single shuffle, and each task streams its partition to its own files. A
    null or empty text is encoded as just `end_id`. Null ids sort first; rows with duplicate ids are all stored,
    ordered by text hash. Empty input produces a corpus with no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = storage.make_output_folder(spark, folder)

    def encode_and_assign_files(
        batches: Batches,
    ) -> Iterator[tuple[str, int | None, np.ndarray]]:
        doc_counter = itertools.count()
        for chunk in rebatch_by_bytes(batches, "text"):
            partition = chunk["partition"][0].as_py()
            encoded = tokens.encoder(tokenizer_path).encode(chunk["text"], end_id)
            for doc_id, token_ids, doc_index in zip(
                chunk["doc_id"].to_pylist(), encoded, doc_counter
            ):
                yield f"tokens-{partition:07d}-{doc_index // docs_per_file:06d}.zst", doc_id, token_ids

    def write_partition(batches: Batches) -> Batches:
        for file_name, documents in itertools.groupby(
            encode_and_assign_files(batches), itemgetter(0)
        ):
            token_dtype = (
                "<u2"
                if max(tokens.encoder(tokenizer_path).vocabulary_size - 1, end_id)
                < 2**16
                else "<u4"
            )
            n_tokens, doc_ids = _write_file(
                f"{folder}/{file_name}",
                (row[1:] for row in documents),
                token_dtype,
                level,
            )
            yield pa.record_batch([[file_name], [n_tokens], [doc_ids]], _FILE_SCHEMA)

    sort_cols = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", to_utf8_bytes("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    with_partition_id = sorted_texts.select(
        "doc_id", "text", spark_partition_id().alias("partition")
    )
    files, n_files = materialize_with_count(
        map_batches(with_partition_id, write_partition, from_arrow_schema(_FILE_SCHEMA))
    )

    running_totals = ordered_window(
        files, order_by=["file"], n_rows=n_files, start=running_sum(col("n_tokens"))
    )
    running_totals.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )
    return TokenCorpus(spark, folder)


def _write_file(
    path: str,
    documents: Iterable[tuple[int | None, np.ndarray]],
    token_dtype: str,
    level: int,
) -> tuple[int, list[int | None]]:
    n_tokens, doc_ids = 0, []
    with storage.new_file(path) as stream:
        writer = FrameWriter(stream, level)
        for doc_id, token_ids in documents:
            writer.add(token_ids.astype(token_dtype).tobytes())
            n_tokens += len(token_ids)
            doc_ids.append(doc_id)
        writer.finish(
            json.dumps(
                {"id_type": token_dtype, "doc_ids": doc_ids}, separators=(",", ":")
            ).encode()
        )
    return n_tokens, doc_ids


def _read_file(path: str, start: int, frames: list[int] | None) -> Iterator[tuple]:
    with storage.open_file(path) as file:
        reader = FrameReader(file)
        metadata = json.loads(reader.note)
        token_dtype = np.dtype(metadata["id_type"])
        doc_ids = metadata["doc_ids"]
        token_offsets = (
            start + (np.cumsum(reader.sizes) - reader.sizes) // token_dtype.itemsize
        )
        for frame in range(len(doc_ids)) if frames is None else frames:
            token_ids = np.frombuffer(reader.frame(frame), token_dtype)
            yield doc_ids[frame], token_offsets[frame], len(
                token_ids
            ), token_ids.astype("<u4").tobytes()

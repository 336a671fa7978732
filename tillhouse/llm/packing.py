"""Pack tokenised documents into training windows using Karmarkar-Karp multiway differencing.

Each task tokenises its own documents and packs them in 2 MB batches, so neither text nor token ids are shuffled.
A batch of that size fills several hundred windows, so larger batches would barely improve packing efficiency.
"""

import heapq
import itertools
import math
from bisect import insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import tokens
from tillhouse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    to_batches,
    to_utf8_bytes,
)
from tillhouse.operators.joins import estimated_bytes

# Coalesce small partitions, because each task leaves its last window partly empty.
MIN_TASK_BYTES = 256 << 10

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_WINDOW_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    max_piece: int | None = None,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and pack the token ids into windows of at most `capacity` tokens.

    Returns one row per window: a unique `sequence_id`, its `ids` as unpadded little-endian 32-bit integers,
    and its `pieces`. Each piece records its `doc_id`, its `start` in the document, its `length`, the document's
    `doc_tokens`, and its `offset` in the window. Every token belongs to exactly one piece.

    Long documents are first split into full windows. The remainder stays in one piece, or is split every `max_piece`
    tokens, which reduces padding but fragments documents. Null or empty text produces only `end_id`. Rows are not
    deduplicated by `doc_id`, so each one is packed as a separate document. Other columns are ignored. The output is
    deterministic for the same input partitions.
    """
    max_piece = capacity if max_piece is None else max_piece
    if not 0 < max_piece <= capacity:
        raise ValueError(f"pieces of {max_piece} ids do not fit windows of {capacity}")

    def generate_windows(batches: Batches) -> Iterator[tuple]:
        window_counter = itertools.count()
        for batch in rebatch_by_bytes(batches, "text"):
            encoded = tokens.encoder(tokenizer_path).encode(batch["text"], end_id)
            partition_id = batch["partition"][0].as_py()
            for ids, pieces in _pack_pool(
                batch["doc_id"].to_pylist(), encoded, capacity, max_piece
            ):
                yield partition_id << 32 | next(window_counter), ids, pieces

    def pack_partition(batches: Batches) -> Batches:
        return to_batches(
            generate_windows(batches), _WINDOW_SCHEMA, lambda window: len(window[1])
        )

    texts = docs.select("doc_id", to_utf8_bytes("text"))
    coalesced = texts.coalesce(
        min(estimated_bytes(texts) // MIN_TASK_BYTES + 1, 2**31 - 1)
    )
    return map_batches(
        coalesced.withColumn("partition", spark_partition_id()),
        pack_partition,
        from_arrow_schema(_WINDOW_SCHEMA),
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items, each at most `capacity` long, into balanced windows and return each window's item indices.

    Starts from the lower bound on the number of windows and adds more until none exceeds `capacity`.
    """
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition_by_differencing(lengths, n_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return [items for _, items in windows]
        n_windows += math.ceil(overflow / capacity)


def partition_by_differencing(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items across at most `n_windows` windows and return (load, item indices) pairs in ascending load order.

    Each item starts as its own partial partition. The two partitions with the largest max-min load difference are
    merged, pairing high loads with low loads, until one remains. Empty windows are not stored.
    """
    partitions = [
        (-length, item_idx, [(length, [item_idx])])
        for item_idx, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, merged = sorted((first, second), key=len)
        # Each side's fullest windows pair with the other's empty ones, so only the least loaded need combining.
        n_overlap = max(0, len(merged) + len(smaller) - n_windows)
        pairs = zip(merged[:n_overlap], reversed(smaller[:n_overlap]))
        combined = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in pairs
        ]
        del merged[:n_overlap]
        for window in combined + smaller[n_overlap:]:
            insort(merged, window)
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(partitions, (min_load - merged[-1][0], tiebreaker, merged))
    return partitions[0][2] if partitions else []


def _pack_pool(
    doc_ids: list[int | None], encoded: list[np.ndarray], capacity: int, max_piece: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    full_windows, tails = [], []
    for doc, ids in enumerate(encoded):
        tail_start = len(ids) - len(ids) % capacity
        full_windows += [
            [(doc, start, capacity)] for start in range(0, tail_start, capacity)
        ]
        tails += [
            (doc, start, min(max_piece, len(ids) - start))
            for start in range(tail_start, len(ids), max_piece)
        ]
    assignments = pack_windows([length for _, _, length in tails], capacity)

    for window in full_windows + [
        [tails[item_idx] for item_idx in sorted(items)] for items in assignments
    ]:
        offsets = itertools.accumulate((length for _, _, length in window), initial=0)
        ids = np.concatenate(
            [encoded[doc][start : start + length] for doc, start, length in window],
            dtype="<u4",
        )
        pieces = [
            (doc_ids[doc], start, length, len(encoded[doc]), offset)
            for (doc, start, length), offset in zip(window, offsets)
        ]
        yield ids.tobytes(), pieces

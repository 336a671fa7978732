"""Parquet upserts and key lookups whose cost scales with batch size rather than table size."""

import functools
import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tillhouse.errors import IncompleteTableError
from tillhouse.functions.columns import unique_column_name
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import materialize, scratch_scope

BUCKET_BYTES = 16 * 1024**2
MAX_LAYERS = 8
# Compaction includes the next older layer unless it exceeds this multiple of the newer layers' total size.
FOLD_RATIO = 4


@dataclass(frozen=True)
class _DeltaLayer:
    folder: int
    buckets: int
    n_bytes: int


@dataclass(frozen=True)
class _TableStatus:
    batch_no: int
    schema: StructType
    layers: tuple[_DeltaLayer, ...] = ()
    notes: dict | None = None

    def column(self, base_name: str) -> str:
        """Return an internal column name that does not collide with the table's columns."""
        return unique_column_name(self.schema, base_name)


class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches by a single writer.

    Each batch writes only its changed rows as a new delta layer, and reads exclude rows superseded by a later
    layer. The newest layers are compacted to keep the count within `MAX_LAYERS`. Large layers are bucketed by
    the first key column, so lookups on that column scan only the matching buckets.

    A write is committed once the status file references it. Readers therefore see only complete batches, and a
    batch replayed after a failure is applied exactly once, which makes incremental aggregation safe. A DataFrame
    read before a batch remains valid until the batch after that.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        status = self._status()
        return status.batch_no if status else -1

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._status() is not None

    def notes(self) -> dict | None:
        """Return the metadata committed with the latest batch."""
        status = self._status()
        return status.notes if status else None

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._live_rows(wanted=None)

    def matching(self, wanted: DataFrame) -> DataFrame:
        """Return the rows that match `wanted` on all its columns. `wanted` must be materialized and distinct."""
        return self._live_rows(wanted)

    def replace(
        self, batch_no: int, rows: DataFrame, notes: dict | None = None
    ) -> None:
        """Overwrite the table with `rows`, preserving their order."""
        self._commit(
            self._with_layer(_TableStatus(batch_no, rows.schema, notes=notes), rows)
        )

    def upsert(
        self,
        batch_no: int,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Delete the keys in `deleted`, then insert `rows`, replacing existing rows with the same keys."""
        status = self._status() or _TableStatus(-1, rows.schema)
        if batch_no <= status.batch_no:
            return
        changes = rows.to(status.schema.toNullable())
        if deleted is not None and status.layers:
            tombstones = deleted.select(
                *self.key, lit(True).alias(status.column("deleted"))
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        status = self._with_layer(
            replace(status, batch_no=batch_no, notes=notes), changes
        )
        self._commit(status)
        self._fold(status)

    def merge(
        self, batch_no: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows with unique keys, using `combine` to merge each with the existing row for its key."""
        if not self.exists():
            self.upsert(batch_no, rows)
        elif batch_no > self.last_batch():
            with scratch_scope(self.spark):
                rows = materialize(rows)
                self.upsert(
                    batch_no,
                    combine(self.matching(rows.select(*self.key)).unionByName(rows)),
                )

    def _fold(self, status: _TableStatus) -> None:
        """Compact the newest layers into one if there are too many, or if any has too few buckets for its size."""
        layers = status.layers
        under_bucketed = [
            i
            for i, layer in enumerate(layers)
            if layer.n_bytes > 4 * layer.buckets * BUCKET_BYTES
        ]
        if not under_bucketed and len(layers) <= MAX_LAYERS:
            return
        start = min([*under_bucketed, MAX_LAYERS - 1])
        while start and layers[start - 1].n_bytes <= FOLD_RATIO * sum(
            layer.n_bytes for layer in layers[start:]
        ):
            start -= 1
        rows = (
            self._latest(status, layers[start:], wanted=None) if start else self.read()
        )
        n_buckets = math.ceil(
            sum(layer.n_bytes for layer in layers[start:]) / BUCKET_BYTES
        )
        self._commit(
            self._with_layer(
                replace(status, layers=layers[:start]), rows, max(n_buckets, 1)
            )
        )

    def _with_layer(
        self, status: _TableStatus, rows: DataFrame, n_buckets: int | None = None
    ) -> _TableStatus:
        """Write a new layer over an unused directory, optionally bucketed, and return the updated status."""
        committed = self._status()
        used_ids = {layer.folder for layer in committed.layers} if committed else ()
        folder_id = next(i for i in itertools.count() if i not in used_ids)
        writer = rows.write
        if n_buckets:
            bucket_col = status.column("bucket")
            bucketed = rows.withColumn(bucket_col, self._bucket(n_buckets)).hint(
                "rebalance", bucket_col
            )
            writer = bucketed.sortWithinPartitions(
                bucket_col, *self.key
            ).write.partitionBy(bucket_col)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(folder_id)
        )
        layer = _DeltaLayer(
            folder_id,
            n_buckets or 1,
            filesystem.size(self.spark, self._folder(folder_id)),
        )
        return replace(status, layers=(*status.layers, layer))

    def _live_rows(self, wanted: DataFrame | None) -> DataFrame:
        status = self._status()
        if status is None:
            raise IncompleteTableError(f"no finished table at {self.path}")
        deleted_col = status.column("deleted")
        return (
            self._latest(status, status.layers, wanted)
            .filter(col(deleted_col).isNull())
            .drop(deleted_col)
        )

    def _latest(
        self,
        status: _TableStatus,
        layers: Sequence[_DeltaLayer],
        wanted: DataFrame | None,
    ) -> DataFrame:
        """Return the rows and tombstones that are not superseded by a later layer in `layers`."""
        schema = status.schema.toNullable().add(status.column("deleted"), "boolean")
        version = status.column("layer")
        newer = status.column("later")
        scans = [
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
            .withColumn(version, lit(i))
            for i, paths in enumerate(self._paths(status, layers, wanted))
        ]
        rows = functools.reduce(DataFrame.union, scans)
        if wanted is not None:
            rows = lookup_join(
                rows, wanted, wanted.columns, "left_semi", spread_by=self.key[-1]
            )
        if len(scans) > 1:
            changes = functools.reduce(DataFrame.union, scans[1:]).select(
                struct(*self.key, version).alias(newer)
            )
            key_conditions = [col(name) == col(newer)[name] for name in self.key]
            rows = rows.join(
                changes,
                [*key_conditions, col(version) < col(newer)[version]],
                "left_anti",
            )
        return rows.to(schema)

    def _paths(
        self,
        status: _TableStatus,
        layers: Sequence[_DeltaLayer],
        wanted: DataFrame | None,
    ) -> list[list[str]]:
        """Return the directories to scan for each layer, pruning buckets that cannot match `wanted`."""
        paths = {layer: [self._folder(layer.folder)] for layer in layers}
        bucketed_layers = [layer for layer in layers if layer.buckets > 1]
        if bucketed_layers and wanted is not None and self.key[0] in wanted.columns:
            lookup = wanted.to(StructType([status.schema.toNullable()[self.key[0]]]))
            lookup = lookup.agg(
                *[collect_set(self._bucket(layer.buckets)) for layer in bucketed_layers]
            ).first()
            for layer, bucket_ids in zip(bucketed_layers, lookup):
                bucket_glob = (
                    f"{status.column('bucket')}={{{','.join(map(str, bucket_ids))}}}"
                )
                paths[layer] = filesystem.glob(
                    self.spark, f"{self._folder(layer.folder)}/{bucket_glob}"
                )
        return list(paths.values())

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.key[0]), lit(n_buckets))

    def _folder(self, folder_id: int) -> str:
        return f"{self.path}/layer-{folder_id}"

    def _status(self) -> _TableStatus | None:
        payload = filesystem.read_status(self.spark, f"{self.path}/status.json")
        if payload is None:
            return None
        layers = tuple(_DeltaLayer(**layer) for layer in payload["layers"])
        return _TableStatus(
            payload["batch_no"],
            StructType.fromJson(payload["schema"]),
            layers,
            payload["notes"],
        )

    def _commit(self, status: _TableStatus) -> None:
        payload = asdict(status) | {"schema": status.schema.jsonValue()}
        filesystem.write_status(self.spark, f"{self.path}/status.json", payload)

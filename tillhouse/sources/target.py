"""The serving target for collections: a directory of tables, or a store accessed through a Spark connector."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import IncompleteTableError
from tillhouse.sources.alternating import BlueGreenStore
from tillhouse.sources.documents import JSON_OPTIONS

# Size each row group's Bloom filter adaptively, up to a capacity of several million keys.
_BLOOM_FILTER_SIZING = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number": 8,
    "parquet.bloom.filter.max.bytes": 4 * 1024**2,
}


@dataclass(frozen=True)
class Target:
    """A Spark data source that supports nested types, such as Parquet, ORC or JSON, and its options.

    With a `location`, each collection uses blue-green directories, so a failed load leaves the previous version
    live. Without one, the source is a document store connector, which receives the collection name through the
    option named by `name_option` and defines its own overwrite semantics.
    """

    location: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name_option: str = "collection"

    def stage(
        self, name: str, rows: DataFrame, lookup_key: str | None = None
    ) -> Callable[[], None]:
        """Write the next version of a collection and return a callback that makes it live.

        In Parquet, `lookup_key` gets a Bloom filter for point lookups.
        """
        writer = rows.write.format(self.format).mode("overwrite")
        if lookup_key and self.format == "parquet":
            writer.option(f"parquet.bloom.filter.enabled#{lookup_key}", True).options(
                **_BLOOM_FILTER_SIZING
            )
        if self.location is None:
            writer.options(**self._options({self.name_option: name})).save()
            return lambda: None
        store = self.versions(rows.sparkSession, name)
        staging_dir = store.spare()
        writer.options(**self._options({"path": staging_dir})).save()
        return partial(store.switch, staging_dir, {"schema": rows.schema.jsonValue()})

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a collection."""
        self.stage(name, rows)()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a live collection with its published schema, even if the file format does not store types."""
        reader = spark.read.format(self.format)
        if self.location is not None:
            path, metadata = self.versions(spark, name).current()
            return reader.options(**self._options({"path": path})).load(
                schema=StructType.fromJson(metadata["schema"])
            )
        collection = reader.options(**self._options({self.name_option: name})).load()
        if not collection.columns:
            raise IncompleteTableError(f"{name} is not published")
        return collection

    def versions(self, spark: SparkSession, name: str) -> BlueGreenStore:
        """Return the blue-green store for a collection under the target's location."""
        return BlueGreenStore(spark, f"{self.location}/{name}")

    def _options(self, overrides: dict[str, str]) -> dict[str, str]:
        return {
            **(JSON_OPTIONS if self.format == "json" else {}),
            **self.options,
            **overrides,
        }

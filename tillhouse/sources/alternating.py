"""Replace stored data with no downtime for readers, using a blue-green swap."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.errors import IncompleteTableError
from tillhouse.sources import filesystem


@dataclass(frozen=True)
class BlueGreenStore:
    """A store with two directories, `<path>-a` and `<path>-b`, and a pointer file in `path` to the active one.

    A new version is staged in the inactive directory, where it can be validated, and becomes visible only when the
    pointer is switched. A failed or rejected write leaves the active version unchanged.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether a version has been committed."""
        return self._pointer() is not None

    def current(self) -> tuple[str, dict]:
        """Return the active version's directory and metadata."""
        pointer = self._pointer()
        if pointer is None:
            raise IncompleteTableError(f"no finished table at {self.path}")
        return f"{self.path}-{pointer['side']}", pointer["notes"]

    def spare(self) -> str:
        """Return the inactive directory, where the next version is staged."""
        pointer = self._pointer()
        return f"{self.path}-{'b' if pointer and pointer['side'] == 'a' else 'a'}"

    def switch(self, version_dir: str, metadata: dict) -> None:
        """Activate one of the store's two directories and record its metadata."""
        filesystem.write_status(
            self.spark,
            f"{self.path}/current.json",
            {"side": version_dir[-1], "notes": metadata},
        )

    def _pointer(self) -> dict | None:
        return filesystem.read_status(self.spark, f"{self.path}/current.json")

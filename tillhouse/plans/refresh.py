"""End-to-end refresh pipeline, from a folder of delivered CSV files to the published collections."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import UnknownException

from tillhouse.concurrency import run_concurrently
from tillhouse.plans import bronze, gold, publish, silver
from tillhouse.sources import filesystem
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.target import Target

STAGES = ("sources", "bronze", "silver_clients", "silver_purchases", "gold", "publish")
RETRIES = 2

# I/O failures surface in Python as these exceptions. Validation failures and invalid plans are not retried.
_TRANSIENT_ERRORS = (Py4JJavaError, UnknownException, OSError)
_PROGRESS_FILE = "refresh_progress.json"

log = logging.getLogger(__name__)


def get_unfinished_as_of(lake: Lake) -> datetime | None:
    """Return the as-of time of the lake's last refresh if it did not complete, otherwise None."""
    progress = _read_unfinished_progress(lake)
    return datetime.fromisoformat(progress["settings"]["as_of"]) if progress else None


def _read_unfinished_progress(lake: Lake) -> dict | None:
    # Success markers cannot track progress, because tables from an earlier refresh have them too.
    progress = filesystem.read_status(lake.spark, lake.path(_PROGRESS_FILE))
    return progress if progress and len(progress["seconds"]) < len(STAGES) else None


@dataclass(frozen=True)
class Refresh:
    """A refresh of a lake from a delivery folder, using a single as-of time for all future-date checks.

    Each stage reads only the persisted output of upstream stages and fully overwrites its own output. Stages can
    therefore run independently and are idempotent: rerunning one after a failure neither loses nor duplicates rows.
    """

    source: str
    lake: Lake
    as_of: datetime
    target: Target | None = None
    approximate: bool = False
    retry_pause: float = 5.0

    def run(
        self, resume: bool = False, stop_after: str = STAGES[-1]
    ) -> dict[str, float]:
        """Run the stages in order and return their durations in seconds. An unrecoverable failure aborts the run.

        With `resume`, an unfinished refresh with the same source and settings skips its completed stages.
        """
        progress = _read_unfinished_progress(self.lake) if resume else None
        durations = (
            progress["seconds"]
            if progress and progress["settings"] == self._settings()
            else {}
        )
        self._save_progress(durations)
        for stage in STAGES[len(durations) : STAGES.index(stop_after) + 1]:
            durations[stage] = self.run_stage(stage)
            self._save_progress(durations)
        return durations

    def run_stage(self, stage: str) -> float:
        """Run one stage from the persisted upstream layer, retrying I/O failures up to `RETRIES` times."""
        stage_fn = self._work()[stage]
        start_time = time.monotonic()
        for retries_left in reversed(range(RETRIES + 1)):
            try:
                with scratch_scope(self.lake.spark):
                    stage_fn()
                break
            except _TRANSIENT_ERRORS:
                if not retries_left:
                    raise
                log.warning(
                    "stage %s failed and will be tried again", stage, exc_info=True
                )
                time.sleep(self.retry_pause)
        elapsed = time.monotonic() - start_time
        log.info("stage %s took %.2f s", stage, elapsed)
        return elapsed

    def _work(self) -> dict[str, Callable[[], object]]:
        return {
            "sources": lambda: bronze.land_files(self.lake, self.source),
            "bronze": lambda: bronze.promote_to_bronze(self.lake),
            "silver_clients": self._build_clients,
            "silver_purchases": self._build_purchases,
            "gold": lambda: gold.build_gold(self.lake),
            "publish": lambda: publish.publish(
                self.lake, self.target or publish.default_target(self.lake)
            ),
        }

    def _build_clients(self) -> None:
        validate_datasets = partial(bronze.require_both_datasets, self.lake)
        read_tasks = self._bronze_reads("clients", reserved=gold.SUMMARY_COLUMNS)
        _, raw_df, extra_columns = run_concurrently(
            self.lake.spark, [validate_datasets, *read_tasks]
        )
        silver.build_clients(self.lake, raw_df, self.as_of, extra_columns)

    def _build_purchases(self) -> None:
        raw_df, extra_columns = run_concurrently(
            self.lake.spark, self._bronze_reads("purchases")
        )
        silver.build_purchases(
            self.lake, raw_df, self.as_of, self.approximate, extra_columns
        )

    def _bronze_reads(
        self, dataset: str, reserved: Collection[str] = ()
    ) -> list[Callable[[], object]]:
        lake = self.lake
        return [
            partial(bronze.raw_records, lake, dataset),
            partial(bronze.extra_columns, lake, dataset, reserved),
        ]

    def _settings(self) -> dict:
        return {
            "source": self.source,
            "as_of": self.as_of.isoformat(),
            "approximate": self.approximate,
        }

    def _save_progress(self, durations: dict[str, float]) -> None:
        progress = {"settings": self._settings(), "seconds": durations}
        filesystem.write_status(
            self.lake.spark, self.lake.path(_PROGRESS_FILE), progress
        )

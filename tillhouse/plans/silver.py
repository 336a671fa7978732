"""Bronze to silver: profile, clean, validate and write each dataset, and record its data quality metrics."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, lit, struct

from tillhouse.concurrency import run_concurrently
from tillhouse.errors import DataQualityError
from tillhouse.functions.columns import literal_struct
from tillhouse.operators import profile
from tillhouse.operators.joins import prefilter_by_batch_keys
from tillhouse.plans.cleaning import Cleaning, clean_clients, clean_purchases
from tillhouse.schemas import CLIENT_COLUMNS, PURCHASE_COLUMNS
from tillhouse.sources import csv
from tillhouse.sources.alternating import BlueGreenStore
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import scratch_scope

CLIENTS_PATH = "silver/clients"
PURCHASES_PATH = "silver/purchases"
QUALITY_PATHS = {"clients": "quality/clients", "purchases": "quality/purchases"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverTable:
    """A cleaned table with a unique `key`. Batch 0 holds the last full refresh; later batches hold appended rows."""

    versions: BlueGreenStore
    key: str

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.versions.exists()

    def batches(self) -> BatchLog:
        """Return the batch log of the current table version."""
        return BatchLog(self.versions.spark, self.versions.current()[0])

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.batches().read()

    def notes(self) -> dict:
        """Return the metadata saved by the last overwrite, including its unique `version`."""
        return self.versions.current()[1]

    def replace(
        self, rows: DataFrame, validate: Callable[[], None] = lambda: None, **notes
    ) -> None:
        """Write `rows` to a staging path, then swap it in as the table unless `validate` raises."""
        staging_path = self.versions.spare()
        BatchLog(self.versions.spark, staging_path).restart(rows)
        validate()
        self.versions.switch(staging_path, {"version": uuid.uuid4().hex, **notes})

    def add_new(self, rows: DataFrame) -> int:
        """Append the rows with new keys and return the batch number. `rows` must be materialized and unique by key.

        Existing rows are never updated, so this is idempotent. Columns missing from `rows` are filled with null.
        """
        batch_log = self.batches()
        existing_df = batch_log.read()
        batch_no = batch_log.last_batch() + 1
        new_df = rows.join(
            prefilter_by_batch_keys(existing_df.select(self.key), rows, self.key),
            self.key,
            "left_anti",
        )
        batch_log.append(batch_no, new_df.to(existing_df.schema))
        return batch_no


def clients(lake: Lake) -> SilverTable:
    """Return the lake's silver clients table."""
    return SilverTable(BlueGreenStore(lake.spark, lake.path(CLIENTS_PATH)), "client_id")


def purchases(lake: Lake) -> SilverTable:
    """Return the lake's silver purchases table."""
    return SilverTable(
        BlueGreenStore(lake.spark, lake.path(PURCHASES_PATH)), "purchase_id"
    )


def write_clients(
    lake: Lake, cleaning: Cleaning, extra_columns: Sequence[str] = ()
) -> dict:
    """Overwrite the silver clients, sorted by id, and return their profile. Raises on exact duplicate rows."""
    return _validate_and_write(clients(lake), cleaning, CLIENT_COLUMNS, extra_columns)


def write_purchases(
    lake: Lake, cleaning: Cleaning, extra_columns: Sequence[str] = ()
) -> dict:
    """Overwrite the silver purchases, sorted by id, and return their profile. Raises on exact duplicate rows."""
    log.info(
        "amount bounds: %s to %s",
        cleaning.bounds.lower_bound,
        cleaning.bounds.upper_bound,
    )
    return _validate_and_write(
        purchases(lake), cleaning, PURCHASE_COLUMNS, extra_columns
    )


def read_cleaning_parameters(lake: Lake) -> tuple[datetime, datetime, Row]:
    """Return the as-of times used to clean the silver clients and purchases, and the amount bounds."""
    clients_metadata = clients(lake).notes()
    purchases_metadata = purchases(lake).notes()
    if "as_of" not in clients_metadata or "as_of" not in purchases_metadata:
        raise ValueError(
            f"the silver tables under {lake.root} were not made by cleaning"
        )
    as_of_times = [
        datetime.fromisoformat(metadata["as_of"])
        for metadata in (clients_metadata, purchases_metadata)
    ]
    return *as_of_times, Row(**purchases_metadata["bounds"])


def build_clients(
    lake: Lake, raw_df: DataFrame, as_of: datetime, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean and write the clients, and return their persisted quality record."""
    return _build_with_quality_record(
        lake,
        QUALITY_PATHS["clients"],
        raw_df.select(*CLIENT_COLUMNS),
        lambda: clean_clients(raw_df, as_of),
        lambda cleaning: write_clients(lake, cleaning, extra_columns),
    )


def build_purchases(
    lake: Lake,
    raw_df: DataFrame,
    as_of: datetime,
    approximate: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Clean the purchases against the silver clients, write them, and return their persisted quality record."""
    return _build_with_quality_record(
        lake,
        QUALITY_PATHS["purchases"],
        raw_df.select(*PURCHASE_COLUMNS),
        lambda: clean_purchases(raw_df, clients(lake).read(), as_of, approximate),
        lambda cleaning: write_purchases(lake, cleaning, extra_columns),
    )


def build_silver(
    lake: Lake, raw_clients: DataFrame, raw_purchases: DataFrame, as_of: datetime
) -> DataFrame:
    """Build both silver tables with the same as-of time, and return before/after quality metrics per dataset."""
    clients_summary = _quality_summary(
        "clients", build_clients(lake, raw_clients, as_of)
    )
    return clients_summary.unionByName(
        _quality_summary("purchases", build_purchases(lake, raw_purchases, as_of))
    )


def _validate_and_write(
    table: SilverTable,
    cleaning: Cleaning,
    columns: Sequence[str],
    extras: Sequence[str],
) -> dict:
    """Validate and write the table, deduplicating only once.

    Rows are profiled during the staging write, where they are already co-located by key.
    """
    observation = Observation()
    observed_df = profile.observe_profile(cleaning.sorted_rows(), columns, observation)

    def validate_no_duplicates() -> None:
        if observation.get["duplicates"]:
            raise DataQualityError(
                f"{table.versions.path} would still hold whole-row duplicates"
            )

    cleaning_params = {
        "as_of": cleaning.as_of.isoformat(),
        "bounds": cleaning.bounds and cleaning.bounds.asDict(),
    }
    table.replace(
        csv.expand_extra_fields(observed_df, extras),
        validate_no_duplicates,
        **cleaning_params,
    )
    return profile.get_observed_profile(observed_df.select(*columns), observation)


def _build_with_quality_record(
    lake: Lake,
    table: str,
    raw_df: DataFrame,
    clean: Callable[[], Cleaning],
    write: Callable[[Cleaning], dict],
) -> DataFrame:
    """Profile the raw records while cleaning and writing them, and persist that `initial` profile with the results."""

    def clean_and_write() -> dict:
        cleaning = clean()
        counts, final = run_concurrently(
            lake.spark, [cleaning.tally().first, lambda: write(cleaning)]
        )
        metrics = {
            "cleaning": cleaning.report_of(counts, final["total_rows"]),
            "final": literal_struct(final),
        }
        if cleaning.bounds:
            keys = ("lower_bound", "upper_bound")
            metrics["amounts"] = struct(
                *[lit(cleaning.bounds[key]).cast("double").alias(key) for key in keys]
            )
        return metrics

    with scratch_scope(lake.spark):
        initial, metrics = run_concurrently(
            lake.spark,
            [lambda: profile.profile_raw_table(raw_df).first(), clean_and_write],
        )
    initial_df = lake.spark.range(1, numPartitions=1).select(
        literal_struct(initial.asDict(True)).alias("initial")
    )
    return lake.write(table, initial_df.withColumns(metrics))


def _quality_summary(dataset: str, quality_df: DataFrame) -> DataFrame:
    metric_fields = {
        "rows": "total_rows",
        "missing": "missing_values",
        "duplicates": "duplicates",
    }
    return quality_df.select(
        lit(dataset).alias("dataset"),
        *[
            col(f"{phase}.{field}").alias(f"{phase}_{name}")
            for phase in ("initial", "final")
            for name, field in metric_fields.items()
        ],
        "cleaning.data_loss_percentage",
    )

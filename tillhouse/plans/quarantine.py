"""Quarantine records rejected during cleaning and reprocess them into silver once corrected."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from tillhouse.concurrency import run_concurrently
from tillhouse.errors import IncompleteTableError
from tillhouse.functions.columns import quoted_column_names
from tillhouse.operators import rules
from tillhouse.operators.joins import lookup_join, measured, prefilter_by_batch_keys
from tillhouse.plans import cleaning, silver
from tillhouse.plans.cleaning import Cleaning
from tillhouse.schemas import DATASET_COLUMNS, LINEAGE_COLUMNS, SEQ
from tillhouse.sources import csv
from tillhouse.sources.alternating import BlueGreenStore
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize, scratch_scope

QUARANTINE_PATH = "quarantine/records"

# After row-level validation, these columns no longer affect whether a purchase is rejected.
UNUSED_COLUMNS = ("date_purchase", "product")

_RAW_COLUMN = "_raw"
_SILVER_TABLES = {"clients": silver.clients, "purchases": silver.purchases}


def read(lake: Lake, dataset: str) -> DataFrame:
    """Read a dataset's rejected records, with their raw values, `seq` and rejection `reason`."""
    return Lake(lake.spark, _versions(lake).current()[0]).read(dataset)


def write(
    lake: Lake, cleaning_results: dict[str, tuple[DataFrame, Cleaning]], **notes
) -> None:
    """Overwrite the quarantine with each dataset's rejected raw records."""
    staging = Lake(lake.spark, _versions(lake).spare())

    def write_rejected(dataset: str, raw: DataFrame, cleaned: Cleaning) -> None:
        # Join the raw values last to keep them out of the cleaning shuffles.
        staging.write(dataset, raw.join(materialize(cleaned.rejections()), SEQ))

    run_concurrently(
        lake.spark,
        [
            partial(write_rejected, dataset, *pair)
            for dataset, pair in cleaning_results.items()
        ],
    )
    _versions(lake).switch(staging.root, notes)


def build_quarantine(
    lake: Lake, raw_clients: DataFrame, raw_purchases: DataFrame
) -> None:
    """Write the quarantine for the refresh that built silver from these records, unless it already exists.

    Reuses that refresh's as-of time, amount bounds and clients, so every record is in either silver or quarantine.
    """
    if _is_current(lake):
        return
    clients_as_of, purchases_as_of, bounds = silver.read_cleaning_parameters(lake)
    known_clients = silver.clients(lake).batches().read(until=0)
    with scratch_scope(lake.spark):
        clients = cleaning.clean_clients(raw_clients, clients_as_of).stored()
        purchases = cleaning.clean_purchases(
            raw_purchases,
            known_clients,
            purchases_as_of,
            bounds=bounds,
            omit=UNUSED_COLUMNS,
        )
        cleaning_results = {
            "clients": (raw_clients, clients),
            "purchases": (raw_purchases, purchases),
        }
        write(lake, cleaning_results, silver=_get_silver_versions(lake))


def resubmit(
    lake: Lake, client_corrections: DataFrame, purchase_corrections: DataFrame
) -> None:
    """Reprocess corrected clients, then all quarantined purchases, and add the valid records to silver.

    A correction replaces the five raw values of the quarantined record with the same `seq`. The highest `mend_id`
    takes precedence, and unmatched corrections are ignored. The refresh's rules apply, and existing silver rows are
    kept over any duplicate. A record that fails again stays quarantined with its corrected values and new reason.

    The new quarantine and the released records are committed together before any record is added to silver, so
    the next run completes an interrupted one without losing or duplicating records.
    """
    if not _is_current(lake):
        raise IncompleteTableError(
            f"the last refresh of {lake.root} has no quarantine yet"
        )
    _finish_release(lake)
    clients_as_of, purchases_as_of, bounds = silver.read_cleaning_parameters(lake)
    staging = Lake(lake.spark, _versions(lake).spare())
    with scratch_scope(lake.spark):
        corrected, uncorrected = _apply_corrections(lake, "clients", client_corrections)
        clean_clients = partial(cleaning.clean_clients, as_of=clients_as_of)
        released_clients = _reprocess_records(
            lake,
            staging,
            "clients",
            clean_clients,
            retried=corrected,
            others=uncorrected,
        )

        known_clients = (
            silver.clients(lake)
            .read()
            .select("client_id")
            .union(released_clients.select("client_id"))
        )
        corrected, uncorrected = _apply_corrections(
            lake, "purchases", purchase_corrections
        )
        clean_purchases = partial(
            cleaning.clean_purchases,
            clients=known_clients,
            as_of=purchases_as_of,
            bounds=bounds,
        )
        _reprocess_records(
            lake,
            staging,
            "purchases",
            clean_purchases,
            retried=corrected.union(uncorrected),
            others=uncorrected.limit(0),
        )
    _versions(lake).switch(
        staging.root, {"silver": _get_silver_versions(lake), "releasing": True}
    )
    _finish_release(lake)


def _apply_corrections(
    lake: Lake, dataset: str, corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the latest corrections to a dataset's quarantined records and return (corrected, uncorrected)."""
    rejected = read(lake, dataset)
    columns = DATASET_COLUMNS[dataset]
    latest_corrections = measured(
        corrections.groupBy(SEQ).agg(max_by(struct(*columns), "mend_id").alias("_mend"))
    )
    corrected = rejected.join(latest_corrections, SEQ).withColumns(
        {name: col("_mend")[name] for name in columns}
    )
    return corrected.select(*quoted_column_names(rejected)), rejected.join(
        latest_corrections, SEQ, "left_anti"
    ).select(*quoted_column_names(rejected))


def _reprocess_records(
    lake: Lake,
    staging: Lake,
    dataset: str,
    clean: Callable[[DataFrame], Cleaning],
    retried: DataFrame,
    others: DataFrame,
) -> DataFrame:
    """Stage a dataset's next quarantine version and its released records, and return the released records."""
    raw = retried.drop("reason")
    silver_df = _SILVER_TABLES[dataset](lake).read()
    cleaned = clean(raw.withColumn(_RAW_COLUMN, struct("*"))).stored()

    def tag_duplicate_keys(tagged: DataFrame, key: str) -> DataFrame:
        existing_keys = prefilter_by_batch_keys(
            silver_df.select(key), tagged, key
        ).withColumn("_taken", lit(True))
        joined = lookup_join(tagged, existing_keys, [key], "left", spread_by=SEQ)
        with_conflict_tags = materialize(
            rules.tag_rejected(joined, rules.DUPLICATES, col("_taken")).drop("_taken")
        )
        return materialize(rules.tag_duplicates(with_conflict_tags, key, SEQ))

    validated = reduce(tag_duplicate_keys, cleaned.keys, cleaned.tagged)
    staging.write(
        dataset,
        rules.rejected(validated)
        .select(f"{_RAW_COLUMN}.*", "reason")
        .unionByName(others),
    )
    accepted = rules.accepted(validated).drop(_RAW_COLUMN, *LINEAGE_COLUMNS)
    extra_columns = [
        name
        for name in silver_df.columns
        if name not in accepted.columns or name == csv.EXTRA_FIELDS_COLUMN
    ]
    return staging.write(
        f"released/{dataset}", csv.expand_extra_fields(accepted, extra_columns)
    )


def _finish_release(lake: Lake) -> None:
    path, metadata = _versions(lake).current()
    if metadata.get("releasing"):
        for dataset, get_table in _SILVER_TABLES.items():
            get_table(lake).add_new(Lake(lake.spark, path).read(f"released/{dataset}"))
        _versions(lake).switch(path, metadata | {"releasing": False})


def _is_current(lake: Lake) -> bool:
    return _versions(lake).exists() and _versions(lake).current()[1].get(
        "silver"
    ) == _get_silver_versions(lake)


def _get_silver_versions(lake: Lake) -> list[str]:
    return [get_table(lake).notes()["version"] for get_table in _SILVER_TABLES.values()]


def _versions(lake: Lake) -> BlueGreenStore:
    return BlueGreenStore(lake.spark, lake.path(QUARANTINE_PATH))

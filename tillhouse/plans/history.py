"""Maintain an SCD Type 2 history of client attributes, with a validity period for each version."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.operators import rules
from tillhouse.operators.ordered import (
    monotonic_lead,
    ordered_window,
    monotonic_lag,
    row_number,
)
from tillhouse.plans.cleaning import validate_clients
from tillhouse.schemas import CLIENT_COLUMNS, LANDED_AT, SEQ
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize, materialize_with_count, scratch_scope

_ATTRIBUTE_COLUMNS = CLIENT_COLUMNS[1:]
_ARRIVAL_WINDOW_ARGS = {"partition_by": ["client_id"], "order_by": [LANDED_AT, SEQ]}


@dataclass(frozen=True)
class ClientHistory:
    """Stores client versions and all valid records, since late data can turn an unchanged record into a new version."""

    lake: Lake

    def load(self, raw_clients: DataFrame, as_of: datetime) -> None:
        """Ingest raw records and recompute versions for the affected clients only.

        The history does not depend on how records are split across loads. Rerun an interrupted load to recover.
        """
        records_table = KeyedTable(
            self.lake.spark,
            self.lake.path("history/client_records"),
            ["client_id", SEQ],
        )
        history_table = self._versions()
        with scratch_scope(self.lake.spark):
            valid = rules.accepted(validate_clients(raw_clients, as_of))
            all_records = new_records = materialize(
                valid.select(*CLIENT_COLUMNS, SEQ, LANDED_AT)
            )
            stale_versions = None
            if records_table.exists():
                affected_clients = materialize(
                    new_records.select("client_id").distinct()
                )
                all_records = materialize(
                    records_table.matching(affected_clients).unionByName(new_records)
                )
                stale_versions = history_table.matching(affected_clients)
            history_table.upsert(
                history_table.last_batch() + 1,
                versions(all_records),
                deleted=stale_versions,
            )
            records_table.upsert(records_table.last_batch() + 1, new_records)

    def read(self) -> DataFrame:
        """Return all versions of every client; see `versions`."""
        return self._versions().read()

    def _versions(self) -> KeyedTable:
        return KeyedTable(
            self.lake.spark,
            self.lake.path("history/clients"),
            ["client_id", "version_no"],
        )


def versions(records: DataFrame) -> DataFrame:
    """Build versions from materialized, typed records, keeping each client's attribute changes in arrival order.

    `version_no` starts at 1, and each version is valid from `valid_from` until `valid_to`, which is the start of
    the next version or null for the current one. Duplicate input records count once.
    """
    ordered_attributes = struct(
        LANDED_AT, SEQ, struct(*_ATTRIBUTE_COLUMNS).alias("details")
    )
    with_previous = ordered_window(
        records, **_ARRIVAL_WINDOW_ARGS, before=monotonic_lag(ordered_attributes)
    )
    is_change = ~col("before.details").eqNullSafe(struct(*_ATTRIBUTE_COLUMNS))
    changes, change_count = materialize_with_count(
        with_previous.filter(is_change).drop("before")
    )
    next_start = monotonic_lead(col(LANDED_AT))
    periods = ordered_window(
        changes,
        **_ARRIVAL_WINDOW_ARGS,
        n_rows=change_count,
        place=row_number(),
        valid_to=next_start
    )
    version_no = col("place").cast("int").alias("version_no")
    return periods.select(
        "client_id",
        version_no,
        SEQ,
        *_ATTRIBUTE_COLUMNS,
        col(LANDED_AT).alias("valid_from"),
        "valid_to"
    )

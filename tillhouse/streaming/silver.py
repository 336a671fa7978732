"""Incrementally update the silver tables from streams of raw records.

Deduplication keeps the record with the lowest `seq` per key, regardless of arrival order, so a late record can
replace a stored one. That rules out `dropDuplicates`, which keeps the first record to arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import rules
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.rules import AsOf
from tillhouse.plans import cleaning
from tillhouse.schemas import LANDED_AT, LINEAGE_COLUMNS, SEQ
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.job import StreamJob


class _CleaningJob(StreamJob):
    @property
    def quarantine(self) -> BatchLog:
        """The rejected records, with their raw values and their `reason`."""
        return BatchLog(self.spark, f"{self.folder}/quarantine")

    def _first_valid(
        self,
        batch_df: DataFrame,
        batch_id: int,
        validate: Callable[[DataFrame], DataFrame],
        key: str,
    ) -> DataFrame:
        """Quarantine a batch's invalid records and return the valid record with the lowest `seq` per key."""
        valid, rejected = rules.split_valid_and_rejected(batch_df, validate)
        self.quarantine.append(batch_id, rejected)
        return keep_first(valid, key, SEQ)


class SilverClients(_CleaningJob):
    """Maintain the silver clients table, deduplicated by ID and by email after every batch.

    The job also stores the first record for every ID, including those dropped as duplicates by email.
    These are stored twice, keyed by ID and by email, to limit the data each lookup scans. When a late record
    changes a client's email, the record to keep for the old email is selected from these candidates.
    """

    def start(self, raw_clients: DataFrame, as_of: AsOf = LANDED_AT) -> StreamingQuery:
        """Clean a stream of raw client records."""
        first_by_id = KeyedTable(
            self.spark, f"{self.folder}/first_of_id", ["client_id"]
        )
        candidates = KeyedTable(
            self.spark, f"{self.folder}/claims", ["email", "client_id"]
        )
        silver = self._silver()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates = self._first_valid(
                batch_df,
                batch_id,
                lambda df: cleaning.validate_clients(df, as_of),
                "client_id",
            )
            deduped = materialize(updates)
            existing = deduped.limit(0)
            if first_by_id.exists():
                existing = materialize(
                    first_by_id.matching(deduped.select("client_id"))
                )
                deduped = materialize(
                    keep_first(deduped.unionByName(existing), "client_id", SEQ)
                )
            affected_emails = materialize(
                deduped.select("email").union(existing.select("email")).distinct()
            )
            candidates.upsert(batch_id, deduped, deleted=existing)
            silver.upsert(
                batch_id,
                keep_first(candidates.matching(affected_emails), "email", SEQ),
                deleted=affected_emails,
            )
            # Update this table last: a replay needs its previous state to compute the same changes.
            first_by_id.upsert(batch_id, deduped)

        return self._for_each_batch(raw_clients, process_batch)

    def read(self) -> DataFrame:
        """Return the silver clients without lineage columns."""
        return self._silver().read().drop(*LINEAGE_COLUMNS)

    def _silver(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/clients", ["email"])


class SilverPurchases(_CleaningJob):
    """Maintain silver purchases, deduplicated by ID. The outlier rule needs the full table, so it is skipped."""

    def start(
        self, raw_purchases: DataFrame, clients: DataFrame, as_of: AsOf = LANDED_AT
    ) -> StreamingQuery:
        """Clean a stream of raw purchase records against a stored table of clients."""

        def validate(df: DataFrame) -> DataFrame:
            return cleaning.require_known_client(
                cleaning.validate_purchases(df, as_of), clients
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates = self._first_valid(batch_df, batch_id, validate, "purchase_id")
            self._silver().merge(
                batch_id, updates, lambda df: keep_first(df, "purchase_id", SEQ)
            )

        return self._for_each_batch(raw_purchases, process_batch)

    def read(self) -> DataFrame:
        """Return the silver purchases without lineage columns."""
        return self._silver().read().drop(*LINEAGE_COLUMNS)

    def _silver(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/purchases", ["purchase_id"])

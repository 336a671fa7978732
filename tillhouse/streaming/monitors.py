"""Streaming purchase monitors: daily data quality metrics and amount outlier alerts."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.values import finite
from tillhouse.operators.outliers import is_within_bounds
from tillhouse.operators.rules import REASON_COLUMN, AsOf
from tillhouse.plans import cleaning
from tillhouse.schemas import LANDED_AT
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.job import StreamJob


class QualityMonitor(StreamJob):
    """Count failures of each row-level rule and valid late-arriving records per landing day.

    The aggregation state is only one row per day, so it is kept in Spark's state store.
    """

    def start(
        self, raw_purchases: DataFrame, as_of: AsOf = LANDED_AT
    ) -> StreamingQuery:
        """Start monitoring a stream of raw purchase records."""
        reason = col(REASON_COLUMN)
        landed_day = col(LANDED_AT).cast("date")
        daily_counts = (
            cleaning.validate_purchases(raw_purchases, as_of)
            .groupBy(landed_day.alias("landed_day"))
            .agg(
                count("*").alias("n_rows"),
                *[
                    count_if(reason == name).alias(f"n_{name}")
                    for name in cleaning.PURCHASE_ROW_REASONS
                ],
                count_if(reason.isNull()).alias("n_valid"),
                count_if(
                    reason.isNull() & (col("date_purchase").cast("date") < landed_day)
                ).alias("n_late"),
            )
        )

        def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
            # The state store only advances if the batch is evaluated, so materialize even replays the upsert skips.
            self._days().upsert(batch_id, materialize(updated_counts))

        return self._for_each_batch(daily_counts, process_batch, output_mode="update")

    def read(self) -> DataFrame:
        """Return the daily data quality counts."""
        return self._days().read()

    def _days(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/days", ["landed_day"])


class OutlierAlerts(StreamJob):
    """Emit one alert per delivery whose amount is positive and outside fixed bounds.

    State holds only the IDs that have triggered an alert. A streaming `dropDuplicates` would shuffle all duplicates
    of a delivery to one task, whereas a per-batch `distinct` removes them before the shuffle.
    """

    @property
    def alerts(self) -> BatchLog:
        """The alert log, stored by batch so that consumers can read it incrementally."""
        return BatchLog(self.spark, f"{self.folder}/alerts")

    def start(self, deliveries: DataFrame, bounds: Row) -> StreamingQuery:
        """Start monitoring a stream of typed deliveries, using bounds from `cleaning.compute_amount_bounds`."""
        bound_cols = [
            lit(bounds[name]).cast("double").alias(name)
            for name in ("lower_bound", "upper_bound")
        ]
        amount = col("amount")
        with_bounds = deliveries.select(
            "delivery_id", "purchase_id", "client_id", amount, LANDED_AT, *bound_cols
        )
        alerted_ids = KeyedTable(self.spark, f"{self.folder}/alerted", ["delivery_id"])

        def process_batch(outliers: DataFrame, batch_id: int) -> None:
            alerts = materialize(outliers.distinct())
            if alerted_ids.exists():
                alerts = alerts.join(
                    alerted_ids.matching(alerts.select("delivery_id")),
                    "delivery_id",
                    "left_anti",
                )
            # Write the alerts first: once their IDs are stored, a replay would filter them out.
            self.alerts.append(batch_id, alerts)
            alerted_ids.upsert(batch_id, alerts.select("delivery_id"))

        return self._for_each_batch(
            with_bounds.filter((finite(amount) > 0) & ~is_within_bounds(amount)),
            process_batch,
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()

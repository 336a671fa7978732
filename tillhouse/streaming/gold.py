"""Incrementally update sales aggregates from purchase streams."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import rules
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.rules import AsOf
from tillhouse.plans import gold, publish
from tillhouse.plans.cleaning import screen_deliveries
from tillhouse.schemas import LANDED_AT
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.target import Target
from tillhouse.streaming.job import StreamJob


class MonthlySales(StreamJob):
    """Aggregate monthly sales from deliveries that may be duplicated or arrive late.

    Purchases are deduplicated by keeping the valid delivery with the lowest id. The job tracks which delivery it
    has counted; if one with a lower id arrives, the previous one is retracted from its monthly total.
    """

    def start(
        self, deliveries: DataFrame, clients: DataFrame, as_of: AsOf = LANDED_AT
    ) -> StreamingQuery:
        """Start the query on a stream of typed deliveries, validating them against a stored clients table."""
        counted_table = KeyedTable(
            self.spark, f"{self.folder}/counted", ["purchase_id"]
        )

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            valid = rules.accepted(
                screen_deliveries(batch_df.distinct(), clients, as_of)
            )
            valid = valid.select(
                "purchase_id", "delivery_id", "date_purchase", "amount"
            )
            deduplicated = materialize(keep_first(valid, "purchase_id", "delivery_id"))
            deltas = gold.aggregate_monthly_sales(deduplicated)
            if counted_table.exists():
                existing = materialize(
                    counted_table.matching(deduplicated.select("purchase_id"))
                )
                deduplicated = keep_first(
                    deduplicated.unionByName(existing), "purchase_id", "delivery_id"
                )
                retractions = gold.aggregate_monthly_sales(existing).withColumns(
                    {"total": -col("total"), "n": -col("n")}
                )
                deltas = gold.merge_totals(
                    gold.aggregate_monthly_sales(deduplicated).unionByName(retractions),
                    ["month"],
                )
            # Write monthly totals first: a replay computes the same deltas only while `counted_table` is unchanged.
            self._months().merge(
                batch_no, deltas, lambda df: gold.merge_totals(df, ["month"])
            )
            counted_table.upsert(batch_no, deduplicated)

        return self._for_each_batch(deliveries, process_batch)

    def read(self) -> DataFrame:
        """Return the monthly sales metrics."""
        return gold.compute_monthly_metrics(self._months().read().filter(col("n") > 0))

    def _months(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/months", ["month"])


class ClientSummary(StreamJob):
    """Maintain the client summary serving table and update its refresh record after each batch."""

    def start(self, purchases: DataFrame, clients: DataFrame) -> StreamingQuery:
        """Start the query on a stream of cleaned purchases. Only the first batch reads the static clients table."""
        table = self._served()
        n_clients = clients.count()
        summary = gold.CLIENT_SUMMARY

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            start_time = time.monotonic()
            totals = gold.client_totals(batch_df)
            table.upsert(
                batch_no,
                (
                    summary.changed_rows(table, totals)
                    if table.exists()
                    else summary.rows(clients, totals)
                ),
            )
            load_result = publish.LoadResult(
                "clients", n_clients, time.monotonic() - start_time
            )
            publish.record_loads(
                self.spark, Target(self.folder), batch_no, [load_result]
            )

        return self._for_each_batch(purchases, process_batch)

    def read(self) -> DataFrame:
        """Return the client summary."""
        df = self._served().read()
        return df.drop(df.columns[-1])

    def refresh_record(self) -> DataFrame:
        """Return the publish time, duration and client count for the latest batch."""
        return publish.read_refresh_record(self.spark, Target(self.folder))

    def _served(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/clients", ["client_id"])


class ProductWindows(StreamJob):
    """Aggregate sales per product over sliding windows that start at midnight each day.

    Purchases are pre-aggregated by day and then rolled up into windows, so the cost per purchase does not
    grow with the window length.
    """

    _KEY = ("window_start", "product")

    def start(self, purchases: DataFrame, days: int = 7) -> StreamingQuery:
        """Start the query on a stream of cleaned purchases."""

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            daily_sales = gold.aggregate_sales(
                batch_df, "product", col("date_purchase").cast("date").alias("day")
            )
            exploded = daily_sales.withColumn(
                "age", explode(sequence(lit(0), lit(days - 1)))
            )
            window_totals = gold.merge_totals(
                exploded.withColumn("window_start", date_sub("day", "age")), self._KEY
            )
            self._periods().merge(
                batch_no, window_totals, lambda df: gold.merge_totals(df, self._KEY)
            )

        return self._for_each_batch(purchases, process_batch)

    def read(self) -> DataFrame:
        """Return revenue, average price and sales per product and window, including windows that are still open."""
        return (
            self._periods()
            .read()
            .select(*self._KEY, *gold.figures(gold.PRODUCT_FIGURES))
        )

    def _periods(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/periods", self._KEY)

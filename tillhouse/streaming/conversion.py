"""Join sign-up and purchase streams to find purchases made within a client's conversion window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import whole_days_between
from tillhouse.operators.joins import lookup_join, measured
from tillhouse.sources.batch_log import BatchLog
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.job import StreamJob

_SIGNUP = ("client_id", "country", "date_inscription")
_PURCHASE = ("purchase_id", "client_id", "date_purchase", "amount")


class SignupConversion(StreamJob):
    """Find purchases made within a given number of days after sign-up, regardless of arrival order.

    A stream-stream join without a watermark would keep every purchase in state indefinitely, with all of the
    busiest client's purchases in one skewed partition. Each client signs up only once, so this job resolves a
    purchase as soon as its sign-up is known and buffers only purchases whose sign-up has not arrived.
    """

    def start(
        self, signups: DataFrame, purchases: DataFrame, days: int = 30
    ) -> StreamingQuery:
        """Start the query on a stream of client sign-ups and a stream of cleaned purchases."""
        signups_table = KeyedTable(self.spark, f"{self.folder}/signups", ["client_id"])
        pending_table = KeyedTable(
            self.spark, f"{self.folder}/waiting", ["client_id", "purchase_id"]
        )
        signup_date = col("date_inscription")
        purchase_date = col("date_purchase")
        days_since_signup = whole_days_between(signup_date, purchase_date)
        is_match = (purchase_date >= signup_date) & (days_since_signup < days)

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            new_signups = materialize(
                batch_df.filter(col("purchase_id").isNull()).select(*_SIGNUP)
            )
            signups_table.upsert(batch_no, new_signups)
            pending = batch_df.filter(col("purchase_id").isNotNull()).select(
                *_PURCHASE, lit(False).alias("waited")
            )
            if pending_table.exists():
                buffered = materialize(
                    pending_table.matching(new_signups.select("client_id"))
                )
                pending = pending.unionByName(buffered.withColumn("waited", lit(True)))
            buyer_signups = measured(
                signups_table.matching(
                    materialize(pending.select("client_id").distinct())
                )
            )
            joined = lookup_join(
                pending, buyer_signups, ["client_id"], "left", spread_by="purchase_id"
            )
            joined = materialize(
                joined.filter(is_match | signup_date.isNull() | col("waited"))
            )
            matches = joined.filter(is_match).select(
                "purchase_id",
                *_SIGNUP,
                purchase_date,
                "amount",
                days_since_signup.alias("days_since_signup"),
            )
            # Write matches first: once a purchase is deleted from `pending_table`, a replay cannot match it again.
            self._matches().append(batch_no, matches)
            pending_table.upsert(
                batch_no,
                joined.filter(signup_date.isNull() & ~col("waited")).select(*_PURCHASE),
                deleted=joined.filter(signup_date.isNotNull() & col("waited")),
            )

        events = signups.select(*_SIGNUP).unionByName(
            purchases.select(*_PURCHASE), allowMissingColumns=True
        )
        return self._for_each_batch(events, process_batch)

    def read(self) -> DataFrame:
        """Return the matches so far, with the number of full 24-hour periods between sign-up and purchase."""
        return self._matches().read()

    def _matches(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/matches")

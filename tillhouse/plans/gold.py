"""Aggregate silver data into gold tables of sales by client, product and month.

Each table is built in two steps. *Totals* are exact, additive aggregates. *Metrics* are the served form of those
totals: rounded to cents, with French column names. Each stored row keeps its exact total alongside its metrics
so that incremental and streaming jobs can add to it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, struct

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.columns import quoted_column_names, unique_column_name
from tillhouse.functions.dates import month_index, month_label
from tillhouse.functions.money import (
    TOTAL_TYPE,
    mean_to_cents,
    sum_amounts,
    sum_totals,
    round_to_cents,
)
from tillhouse.plans import silver
from tillhouse.schemas import CLIENT_COLUMNS, PURCHASE_COLUMNS
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize, scratch_scope

# Output column names for each table's sum, mean and count of amounts.
CLIENT_FIGURES = ("total_achats", "panier_moyen", "nb_achats")
PRODUCT_FIGURES = ("chiffre_affaires", "prix_moyen", "nb_ventes")
MONTH_FIGURES = ("chiffre_affaires", "panier_moyen", "nb_achats")
PURCHASE_SPAN = ("premier_achat", "dernier_achat")
SUMMARY_COLUMNS = (*CLIENT_COLUMNS, *CLIENT_FIGURES, *PURCHASE_SPAN)


def purchase_month() -> Column:
    """Return the calendar month index of the purchase date, aliased as `month`."""
    return month_index(col("date_purchase")).alias("month")


def aggregate_sales(
    purchases: DataFrame, *keys: str | Column, more: Sequence[Column] = ()
) -> DataFrame:
    """Compute the exact `total` amount and row count `n` per key, plus any extra aggregates in `more`."""
    return purchases.groupBy(*keys).agg(
        sum_amounts().alias("total"), count("*").alias("n"), *more
    )


def aggregate_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Apply `aggregate_sales` by calendar `month`."""
    return aggregate_sales(purchases, purchase_month())


def client_totals(purchases: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Apply `aggregate_sales` by client, adding the first and last purchase dates."""
    date_aggregates = [
        agg_func("date_purchase").alias(name)
        for agg_func, name in zip((F.min, F.max), PURCHASE_SPAN)
    ]
    return aggregate_sales(purchases, "client_id", more=[*date_aggregates, *more])


def merge_totals(totals: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge partial totals into one row per key, equivalent to aggregating all their purchases at once."""
    aggregates = {
        "total": F.sum("total").cast(TOTAL_TYPE),
        "n": F.sum("n"),
        "premier_achat": F.min("premier_achat"),
        "dernier_achat": F.max("dernier_achat"),
        "last_batch": F.max("last_batch"),
    }
    return totals.groupBy(*keys).agg(
        *[
            expr.alias(name)
            for name, expr in aggregates.items()
            if name in totals.columns
        ]
    )


def figures(names: Sequence[str], prefix: str = "") -> list[Column]:
    """Build the rounded sum, rounded mean and count columns from totals. Missing totals yield 0.

    `prefix` qualifies the input columns, e.g. `totals.`, to avoid ambiguous references.
    """
    total = col(f"{prefix}total")
    n = col(f"{prefix}n")
    metrics = (round_to_cents(total), mean_to_cents(total, n), coalesce(n, lit(0)))
    return [metric.alias(name) for metric, name in zip(metrics, names, strict=True)]


def compute_client_metrics(
    clients: DataFrame, totals: DataFrame, *more: Column
) -> DataFrame:
    """Join clients to their sales metrics. Clients without purchases get zero metrics and null purchase dates."""
    joined = clients.alias("clients").join(totals.alias("totals"), "client_id", "left")
    client_columns = [f"clients.{name}" for name in quoted_column_names(clients)]
    return joined.select(
        *client_columns, *figures(CLIENT_FIGURES, "totals."), *PURCHASE_SPAN, *more
    )


def compute_monthly_metrics(totals: DataFrame) -> DataFrame:
    """Convert monthly totals to served metrics."""
    return totals.select(
        month_label(col("month")).alias("mois"), *figures(MONTH_FIGURES)
    )


def client_summary(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return every client with total spend, average order value, purchase count and first and last purchase dates.

    Purchases are aggregated to one row per client first, so high-volume clients do not skew the join.
    """
    return compute_client_metrics(clients, client_totals(purchases))


def product_stats(purchases: DataFrame) -> DataFrame:
    """Compute revenue, average price and sales count, grouped by exact product name."""
    return aggregate_sales(purchases, "product").select(
        "product", *figures(PRODUCT_FIGURES)
    )


def monthly_sales(purchases: DataFrame) -> DataFrame:
    """Compute revenue, average order value and purchase count for each month with purchases."""
    return compute_monthly_metrics(aggregate_monthly_sales(purchases))


@dataclass(frozen=True)
class GoldTable:
    """A stored table of metrics by `key`. Its last column holds each row's exact `total` and `last_batch`."""

    name: str
    key: str
    figures: tuple[str, str, str]
    totals_of: Callable[..., DataFrame]
    order: Callable[[], list[Column]] = list

    @property
    def is_per_client(self) -> bool:
        """Whether the table has a row for every client, including those without purchases."""
        return self.key == "client_id"

    def stored(self, lake: Lake) -> KeyedTable:
        """Return the underlying lake table, which includes the exact totals."""
        return KeyedTable(lake.spark, lake.path(f"gold/{self.name}"), [self.key])

    def read(self, lake: Lake, last_batch: str | None = None) -> DataFrame:
        """Read the served columns. `last_batch` names an optional column for each row's latest purchase batch."""
        df = self.stored(lake).read()
        batch_columns = [df[-1]["last_batch"].alias(last_batch)] if last_batch else []
        return df.select(*quoted_column_names(df)[:-1], *batch_columns)

    def rows(self, clients: DataFrame | None, totals: DataFrame) -> DataFrame:
        """Build the rows to store from `totals`, which has a `last_batch` column except during a full refresh."""
        last_batch = (
            col("totals.last_batch") if "last_batch" in totals.columns else lit(None)
        )
        exact_state = struct(
            "totals.total",
            coalesce(last_batch, lit(0)).cast("long").alias("last_batch"),
        )
        if self.is_per_client:
            return compute_client_metrics(
                clients, totals, exact_state.alias(unique_column_name(clients, "exact"))
            )
        return totals.alias("totals").select(
            self.key, *figures(self.figures), exact_state.alias("_exact")
        )

    def write(
        self,
        lake: Lake,
        clients: DataFrame | None,
        purchases: DataFrame,
        seen: dict | None = None,
    ) -> DataFrame:
        """Overwrite the table, applying its sort order if it has one, and read it back."""
        df = self.rows(clients, self.totals_of(purchases))
        table = self.stored(lake)
        table.replace(
            table.last_batch() + 1,
            df.orderBy(*self.order()) if self.order() else df,
            notes=seen,
        )
        return self.read(lake)

    def changed_rows(
        self, table: KeyedTable, totals: DataFrame, new_clients: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows to upsert into `table` for the given incremental totals and new clients."""
        totals = materialize(totals)
        existing = materialize(table.matching(totals.select(self.key)))
        date_columns = PURCHASE_SPAN if self.is_per_client else ()
        existing_totals = existing.select(
            self.key,
            f"{existing.columns[-1]}.*",
            col(self.figures[2]).alias("n"),
            *date_columns,
        )
        merged_totals = merge_totals(
            existing_totals.unionByName(totals, allowMissingColumns=True), [self.key]
        )
        attributes = existing.select(
            *quoted_column_names(existing)[: -1 - len(self.figures) - len(date_columns)]
        )
        return self.rows(
            attributes if new_clients is None else attributes.union(new_clients),
            merged_totals,
        )

    def catch_up(self, lake: Lake) -> None:
        """Upsert changes from unprocessed silver batches, or rebuild the table after a full refresh."""
        table = self.stored(lake)
        current_checkpoint = _get_silver_checkpoint(lake)
        saved_checkpoint = table.notes()
        if (
            saved_checkpoint is None
            or saved_checkpoint["versions"] != current_checkpoint["versions"]
        ):
            self.write(
                lake,
                *_read_silver_at_checkpoint(lake, current_checkpoint),
                seen=current_checkpoint,
            )
        elif saved_checkpoint != current_checkpoint:
            new_clients = (
                silver.clients(lake)
                .batches()
                .read(saved_checkpoint["clients"], current_checkpoint["clients"])
            )
            new_purchases = (
                silver.purchases(lake)
                .batches()
                .numbered(
                    saved_checkpoint["purchases"], current_checkpoint["purchases"]
                )
            )
            new_purchases = new_purchases.select(
                *PURCHASE_COLUMNS, new_purchases[-1].alias("batch")
            )
            totals = self.totals_of(
                new_purchases, more=[F.max("batch").alias("last_batch")]
            )
            with scratch_scope(lake.spark):
                updates = self.changed_rows(
                    table, totals, new_clients if self.is_per_client else None
                )
                table.upsert(table.last_batch() + 1, updates, notes=current_checkpoint)


def _aggregate_product_sales(
    purchases: DataFrame, more: Sequence[Column] = ()
) -> DataFrame:
    return aggregate_sales(purchases, "product", more=more)


def _aggregate_sales_by_month_label(
    purchases: DataFrame, more: Sequence[Column] = ()
) -> DataFrame:
    totals = aggregate_sales(purchases, purchase_month(), more=more)
    return totals.withColumn("mois", month_label(col("month"))).drop("month")


CLIENT_SUMMARY = GoldTable("client_summary", "client_id", CLIENT_FIGURES, client_totals)
PRODUCT_STATS = GoldTable(
    "product_stats",
    "product",
    PRODUCT_FIGURES,
    _aggregate_product_sales,
    lambda: [desc("chiffre_affaires"), asc("product")],
)
MONTHLY_SALES = GoldTable(
    "monthly_sales",
    "mois",
    MONTH_FIGURES,
    _aggregate_sales_by_month_label,
    lambda: [asc("mois")],
)
TABLES = (CLIENT_SUMMARY, PRODUCT_STATS, MONTHLY_SALES)


def write_gold(
    lake: Lake, clients: DataFrame, purchases: DataFrame, seen: dict | None = None
) -> None:
    """Overwrite all three gold tables. `seen` is the silver checkpoint the inputs were read at, if any."""
    run_concurrently(
        lake.spark,
        [partial(table.write, lake, clients, purchases, seen) for table in TABLES],
    )


def build_gold(lake: Lake) -> None:
    """Rebuild all three gold tables using only the lake's stored silver tables."""
    checkpoint = _get_silver_checkpoint(lake)
    write_gold(lake, *_read_silver_at_checkpoint(lake, checkpoint), seen=checkpoint)


def catch_up(lake: Lake) -> None:
    """Bring all three gold tables up to date with the silver layer."""
    run_concurrently(lake.spark, [partial(table.catch_up, lake) for table in TABLES])


def describe_gold(lake: Lake) -> DataFrame:
    """Return the row count, total revenue and purchase count of each stored gold table."""
    summaries = [
        table.read(lake).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("n_rows"),
            round_to_cents(sum_totals(table.figures[0])).alias("total_ca"),
            coalesce(F.sum(table.figures[2]), lit(0)).alias("total_purchases"),
        )
        for table in TABLES
    ]
    return reduce(DataFrame.unionByName, summaries)


def _get_silver_checkpoint(lake: Lake) -> dict:
    # Clients are written before their purchases, so checking purchases first ensures no purchase is orphaned.
    tables = {"purchases": silver.purchases(lake), "clients": silver.clients(lake)}
    latest_batches = {
        name: table.batches().last_batch() for name, table in tables.items()
    }
    return latest_batches | {
        "versions": [table.notes()["version"] for table in tables.values()]
    }


def _read_silver_at_checkpoint(
    lake: Lake, checkpoint: dict
) -> tuple[DataFrame, DataFrame]:
    clients = silver.clients(lake).batches().read(until=checkpoint["clients"])
    return clients, silver.purchases(lake).batches().read(until=checkpoint["purchases"])

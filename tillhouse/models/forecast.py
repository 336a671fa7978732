"""Forecast monthly revenue per product from its level, shop-wide growth and seasonality.

Each forecast is the revenue of the same month a year earlier, scaled by the shop's recent growth. That revenue
is estimated in two ways: the product's own revenue, which is noisy, and its average share of shop revenue, which
misses product-specific seasonality. The blend weight is fitted by least squares on the past year.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lit, sequence, when

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import safe_divide, mean_to_cents, round_to_cents
from tillhouse.plans.gold import purchase_month, aggregate_sales
from tillhouse.sources.scratch import materialize

MONTHS_PER_YEAR = 12
GROWTH_MONTHS = 3


def forecast_revenue(
    purchases: DataFrame, cutoff: datetime, months: int = 3
) -> DataFrame:
    """Return monthly `forecast_ca` and `actual_ca` from the cutoff month on, for each product sold before it.

    `baseline_ca` is the product's mean monthly revenue over the past year, and the fallback forecast when there
    is too little history to estimate growth and seasonality. Both use only data from before the cutoff month.
    """
    if not 1 <= months <= MONTHS_PER_YEAR:
        raise ValueError(
            f"the forecast reaches 1 to {MONTHS_PER_YEAR} months ahead, got {months}"
        )
    origin = cutoff.year * MONTHS_PER_YEAR + cutoff.month - 1
    month = col("month")
    totals = materialize(aggregate_sales(purchases, "product", purchase_month()))
    history = totals.filter(month < origin)

    shop_totals = (
        history.filter(month >= origin - 2 * MONTHS_PER_YEAR)
        .groupBy("month")
        .agg(F.sum("total").alias("shop"))
    )
    calendar = explode(
        sequence(lit(origin - 2 * MONTHS_PER_YEAR), lit(origin + months - 1))
    )
    product_months = history.select("product").distinct().withColumn("month", calendar)
    series = (
        product_months.join(totals, ["product", "month"], "left")
        .join(shop_totals, "month", "left")
        .fillna(0)
    )
    estimates = materialize(
        _with_share_estimates(series, origin).filter(month >= origin - MONTHS_PER_YEAR)
    )

    own_share = col("own")
    pooled_share = col("pooled")
    blended_share = pooled_share + _fit_blend_weight(
        estimates.filter(month < origin)
    ) * (own_share - pooled_share)
    baseline = mean_to_cents(col("past_year"), lit(MONTHS_PER_YEAR))
    return estimates.filter(month >= origin).select(
        "product",
        month_label(month).alias("mois"),
        round_to_cents(col("total")).alias("actual_ca"),
        baseline.alias("baseline_ca"),
        coalesce(F.round(blended_share * col("shop_forecast"), 2), baseline).alias(
            "forecast_ca"
        ),
    )


def _with_share_estimates(series: DataFrame, origin: int) -> DataFrame:
    """Add both estimates of a product's prior-year revenue share, its past-year total and the shop forecast."""
    product_window = Window.partitionBy("product")

    def sum_months(column: str, start: int, count: int) -> Column:
        return F.sum(
            when(col("month").between(start, start + count - 1), col(column))
        ).over(product_window)

    def annual_share(start: int) -> Column:
        return safe_divide(
            sum_months("total", start, MONTHS_PER_YEAR),
            sum_months("shop", start, MONTHS_PER_YEAR),
        )

    def lag_one_year(column: str) -> Column:
        return lag(column, MONTHS_PER_YEAR).over(product_window.orderBy("month"))

    growth_start = origin - GROWTH_MONTHS
    growth = safe_divide(
        sum_months("shop", growth_start, GROWTH_MONTHS),
        sum_months("shop", growth_start - MONTHS_PER_YEAR, GROWTH_MONTHS),
    )
    is_past = col("month") < origin
    return series.withColumns(
        {
            "past_year": sum_months("total", origin - MONTHS_PER_YEAR, MONTHS_PER_YEAR),
            "own": safe_divide(lag_one_year("total"), lag_one_year("shop")),
            "pooled": when(
                is_past, annual_share(origin - 2 * MONTHS_PER_YEAR)
            ).otherwise(annual_share(origin - MONTHS_PER_YEAR)),
            "shop_forecast": lag_one_year("shop") * growth,
        }
    )


def _fit_blend_weight(past_estimates: DataFrame) -> float:
    """Fit the weight of the `own` estimate by least squares on the past year's shares, clipped to [0, 1]."""
    share_diff = col("own") - col("pooled")
    residual = safe_divide(col("total"), col("shop")) - col("pooled")
    slope = past_estimates.filter(residual.isNotNull()).agg(
        safe_divide(F.sum(share_diff * residual), F.sum(share_diff * share_diff))
    )
    return round(min(max(slope.first()[0] or 0.0, 0.0), 1.0), 4)

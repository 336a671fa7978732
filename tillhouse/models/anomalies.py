"""Detect anomalous purchase amounts, given the product, season and client.

The log amount is modelled as the product's median plus a month-of-year effect and a client effect. Each effect
is a mean of clipped residuals, which makes it robust to past anomalies, and is shrunk towards zero when it is
estimated from few purchases.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    month,
    percentile,
    rint,
)

from tillhouse.functions.values import finite
from tillhouse.operators.joins import HotKeys, lookup_join, measured
from tillhouse.operators.rules import REASON_COLUMN
from tillhouse.plans.cleaning import screen_deliveries
from tillhouse.schemas import PURCHASE_COLUMNS
from tillhouse.sources.scratch import materialize

ANOMALY_THRESHOLD = 4.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Assume amounts vary by at least 2%, so a one-cent deviation from a constant price is not flagged.
_MIN_SPREAD = 0.02
# Prior strength: with this many purchases, an observed effect or spread has the same weight as the prior.
_PRIOR_PURCHASES = 2
# Clip log residuals to a factor of e (about 2.7) in either direction.
_RESIDUAL_CLIP = 1.0
# Histogram bin width for log amounts. Binning bounds the number of distinct values used to compute a median.
_STEP = 0.002


@dataclass(frozen=True)
class AmountModel:
    """Global and per-product level and spread of log amounts, with materialized season and client effects."""

    level: float | None
    spread: float
    products: DataFrame
    seasons: DataFrame
    clients: DataFrame

    @classmethod
    def fit(cls, purchases: DataFrame) -> "AmountModel":
        """Fit the model on cleaned, materialized purchases."""
        binned_log_amount = (rint(log("amount") / _STEP) * _STEP).alias("value")
        histogram = materialize(purchases.groupBy("product", binned_log_amount).count())
        quartiles = percentile("value", [0.25, 0.5, 0.75], col("count"))
        n = F.sum("count")
        observed_spread = greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD)
        )
        level, spread = histogram.agg(quartiles[1], observed_spread).first()
        smoothed_spread = (n * observed_spread + _PRIOR_PURCHASES * spread) / (
            n + _PRIOR_PURCHASES
        )
        products = materialize(
            histogram.groupBy("product").agg(
                quartiles[1].alias("level"), smoothed_spread.alias("spread")
            )
        )

        with_season = _with_season(purchases)
        joined = lookup_join(
            with_season, products, ["product"], spread_by="purchase_id"
        )
        residual = log("amount") - col("level")
        seasons = materialize(
            joined.groupBy("season").agg(
                _smoothed_effect(residual).alias("season_effect")
            )
        )
        joined = lookup_join(
            joined,
            seasons,
            ["season"],
            spread_by="purchase_id",
            hot=HotKeys(with_season, ["season"]),
        )
        client_effect = _smoothed_effect(residual - col("season_effect")).alias(
            "client_effect"
        )
        return cls(
            level,
            spread,
            products,
            seasons,
            materialize(joined.groupBy("client_id").agg(client_effect)),
        )

    def score(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add `expected_amount` and `score`, the absolute robust z-score of the log amount.

        Unseen products fall back to the global level and spread, and unseen clients get a zero effect. The score
        is null unless the amount is a finite positive number.
        """
        joined = with_season = _with_season(df)
        for lookup, key in (
            (self.products, "product"),
            (self.seasons, "season"),
            (self.clients, "client_id"),
        ):
            joined = lookup_join(
                joined,
                lookup,
                [key],
                "left",
                spread_by=spread_by,
                hot=HotKeys(with_season, [key]),
            )
        effects = [
            coalesce(name, lit(0.0)) for name in ("season_effect", "client_effect")
        ]
        expected_log = coalesce("level", lit(self.level)) + effects[0] + effects[1]
        z_score = F.abs(log(finite(col("amount"))) - expected_log) / coalesce(
            "spread", lit(self.spread)
        )
        expected_amount = F.round(exp(expected_log), 2)
        score = F.round(z_score, 4)
        return joined.select(
            *df.columns, expected_amount.alias("expected_amount"), score.alias("score")
        )


def score_deliveries(
    model: AmountModel, deliveries: DataFrame, clients: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each distinct delivery with its score, an `is_anomaly` flag and any failed validation rule."""
    validated = screen_deliveries(deliveries.distinct(), clients, as_of)
    records = validated.select(
        "delivery_id", *PURCHASE_COLUMNS, col(REASON_COLUMN).alias("failed_rule")
    )
    scored = model.score(measured(records), spread_by="delivery_id")
    return scored.withColumn(
        "is_anomaly", coalesce(col("score") > ANOMALY_THRESHOLD, lit(False))
    )


def _with_season(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("season", month("date_purchase"))


def _smoothed_effect(residual: Column) -> Column:
    clipped = least(greatest(residual, lit(-_RESIDUAL_CLIP)), lit(_RESIDUAL_CLIP))
    return F.sum(clipped) / (count("*") + _PRIOR_PURCHASES)

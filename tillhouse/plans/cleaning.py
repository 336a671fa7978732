"""Validation and deduplication rules for raw client and purchase records.

Rule order affects the result: a row is counted under the first rule it fails, and a rejected row cannot cause
another row to be rejected by a later rule. Columns not covered by the rules pass through unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_if, struct

from tillhouse.functions.columns import literal_struct
from tillhouse.functions.money import percentage
from tillhouse.functions.values import read_amount, read_date, read_id
from tillhouse.operators import outliers, rules
from tillhouse.operators.dedup import keep_first_sequentially, keep_first_sorted
from tillhouse.operators.rules import REASON_COLUMN, AsOf
from tillhouse.schemas import LANDED_AT, LINEAGE_COLUMNS, SEQ, UNKNOWN, UNKNOWN_PRODUCT
from tillhouse.sources.scratch import materialize

CLIENT_PARSERS = {"client_id": read_id, "date_inscription": read_date}
PURCHASE_PARSERS = {
    "purchase_id": read_id,
    "client_id": read_id,
    "date_purchase": read_date,
    "amount": read_amount,
}

CLIENT_DEFAULTS = {"name": UNKNOWN, "country": UNKNOWN}
PURCHASE_DEFAULTS = {"product": UNKNOWN_PRODUCT}

CLIENT_ROW_REASONS = (
    rules.NULL_CRITICAL,
    rules.INVALID_DATES,
    rules.FUTURE_DATES,
    rules.INVALID_EMAILS,
)
PURCHASE_ROW_REASONS = (
    rules.NULL_CRITICAL,
    rules.INVALID_DATES,
    rules.FUTURE_DATES,
    rules.INVALID_AMOUNTS,
)


@dataclass(frozen=True)
class Cleaning:
    """A dataset's typed records, tagged by every rule except the final deduplication (first row per key).

    `bounds` holds the quartiles and amount bounds used by the outlier rule, if it was applied.
    """

    tagged: DataFrame
    keys: tuple[str, ...]
    reasons: tuple[str, ...]
    as_of: datetime
    bounds: Row | None = None
    is_stored: bool = False

    def stored(self) -> "Cleaning":
        """Return this result with its tagged records materialized, to avoid recomputation on repeated reads."""
        return (
            self
            if self.is_stored
            else replace(self, tagged=materialize(self.tagged), is_stored=True)
        )

    def rows(self) -> DataFrame:
        """Return the valid, deduplicated rows without lineage columns."""
        return keep_first_sequentially(
            rules.accepted(self.tagged), self.keys, SEQ
        ).drop(*LINEAGE_COLUMNS)

    def sorted_rows(self) -> DataFrame:
        """Return the cleaned rows sorted by the first key."""
        if len(self.keys) > 1:
            return self.rows().orderBy(self.keys[0])
        return keep_first_sorted(rules.accepted(self.tagged), self.keys[0], SEQ).drop(
            *LINEAGE_COLUMNS
        )

    def rejections(self) -> DataFrame:
        """Return the `seq` and `reason` of every rejected record, including duplicates."""
        tagged = reduce(
            lambda df, key: rules.tag_duplicates(df, key, SEQ), self.keys, self.tagged
        )
        return rules.rejected(tagged).select(SEQ, "reason")

    def tally(self) -> DataFrame:
        """Return one row with `initial_rows` and the rejection count for each rule except deduplication."""
        rejection_counts = [
            count_if(col(REASON_COLUMN) == reason).alias(f"removed_{reason}")
            for reason in self.reasons
        ]
        return self.tagged.agg(count("*").alias("initial_rows"), *rejection_counts)

    def report(self) -> DataFrame:
        """Return a one-row quality report: initial count, rejections per rule, final count and loss percentage."""
        counts = self.tally().withColumn(
            "final_rows", self.rows().agg(count("*")).scalar()
        )
        return counts.select(
            self._report(struct(*counts.columns)).alias("report")
        ).select("report.*")

    def report_of(self, counts: Row, final_rows: int) -> Column:
        """Build the report struct from the `tally` result and the row count of an already written clean table."""
        return self._report(
            literal_struct(counts.asDict() | {"final_rows": final_rows})
        )

    def _report(self, counts: Column) -> Column:
        rejection_fields = [f"removed_{reason}" for reason in self.reasons]
        total_rejected = counts["initial_rows"] - counts["final_rows"]
        return struct(
            *[counts[name].alias(name) for name in ("initial_rows", *rejection_fields)],
            (total_rejected - sum(counts[name] for name in rejection_fields)).alias(
                f"removed_{rules.DUPLICATES}"
            ),
            counts["final_rows"].alias("final_rows"),
            percentage(total_rejected, counts["initial_rows"]).alias(
                "data_loss_percentage"
            ),
        )


def validate_clients(raw: DataFrame, as_of: AsOf) -> DataFrame:
    """Parse raw client records and tag those that fail row-level validation."""
    return (
        raw.transform(rules.convert, CLIENT_PARSERS)
        .transform(rules.nullify_missing, ["email"])
        .transform(rules.require_values, ["client_id", "email"])
        .transform(rules.require_values, ["date_inscription"], rules.INVALID_DATES)
        .transform(rules.require_past, "date_inscription", as_of)
        .transform(rules.normalize_emails, "email")
        .transform(rules.require_email, "email")
        .transform(rules.fill_defaults, CLIENT_DEFAULTS)
        .transform(rules.strip_text, list(CLIENT_DEFAULTS))
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Fill missing product names with the default and trim the rest."""
    return raw.transform(rules.fill_defaults, PURCHASE_DEFAULTS).transform(
        rules.strip_text, ["product"]
    )


def validate_purchases(raw: DataFrame, as_of: AsOf) -> DataFrame:
    """Parse raw purchase records and tag those that fail row-level validation.

    An unparseable ID is treated as missing, while an unparseable date or amount has its own rejection reason.
    """
    return (
        raw.transform(rules.convert, {"purchase_id": read_id, "client_id": read_id})
        .transform(rules.nullify_missing, ["date_purchase", "amount"])
        .transform(rules.require_values, list(PURCHASE_PARSERS))
        .transform(rules.convert, {"date_purchase": read_date, "amount": read_amount})
        .transform(rules.require_values, ["date_purchase"], rules.INVALID_DATES)
        .transform(rules.require_past, "date_purchase", as_of)
        .transform(rules.require_positive, "amount")
        .transform(clean_products)
    )


def screen_deliveries(
    deliveries: DataFrame, clients: DataFrame, as_of: AsOf
) -> DataFrame:
    """Validate typed purchase records and tag those that must not be merged. Each delivery must appear only once."""
    return (
        deliveries.transform(rules.require_values, list(PURCHASE_PARSERS))
        .transform(rules.require_past, "date_purchase", as_of)
        .transform(rules.require_positive, "amount")
        .transform(require_known_client, clients, spread_by="delivery_id")
        .fillna(PURCHASE_DEFAULTS)
        .transform(rules.strip_text, ["product"])
    )


def require_known_client(
    purchases: DataFrame, clients: DataFrame, spread_by: str = SEQ
) -> DataFrame:
    """Tag purchases whose client is not in `clients`. They are rejected, never reassigned to another account."""
    return rules.require_foreign_key(
        purchases, clients, "client_id", rules.INVALID_CLIENTS, spread_by
    )


def clean_clients(raw: DataFrame, as_of: datetime) -> Cleaning:
    """Validate client records, then deduplicate by ID followed by email, keeping the first record each time."""
    return Cleaning(
        validate_clients(raw, as_of), ("client_id", "email"), CLIENT_ROW_REASONS, as_of
    )


def clean_purchases(
    raw: DataFrame,
    clients: DataFrame,
    as_of: datetime,
    approximate: bool = False,
    omit: Sequence[str] = (),
    bounds: Row | None = None,
) -> Cleaning:
    """Validate purchase records, reject unknown clients and then outliers, and keep the first record per ID.

    Quartiles are computed over all amounts that reach the outlier rule, including duplicates. Set `approximate`
    to estimate them with a sketch in one scan regardless of cardinality, or pass `bounds` to reuse those from an
    earlier run. The validated records are materialized, so use `omit` to avoid storing unneeded columns such as
    the product.
    """
    validated = materialize(
        require_known_client(validate_purchases(raw, as_of), clients).drop(
            LANDED_AT, *omit
        )
    )
    bounds = bounds or compute_amount_bounds(rules.accepted(validated), approximate)
    tagged = rules.require_within_bounds(
        validated, "amount", bounds.lower_bound, bounds.upper_bound
    )
    reasons = (*PURCHASE_ROW_REASONS, rules.INVALID_CLIENTS, rules.OUTLIERS)
    return Cleaning(tagged, ("purchase_id",), reasons, as_of, bounds, is_stored=True)


def compute_amount_bounds(purchases: DataFrame, approximate: bool = False) -> Row:
    """Return `n`, `q1`, `q3`, `lower_bound` and `upper_bound` for the amounts, or 0 and nulls if there are none."""
    if approximate:
        return outliers.with_approximate_bounds(
            purchases.agg(*outliers.approximate_quartile_aggregates("amount"))
        ).first()
    return outliers.overall_bounds(purchases, "amount")

"""Generate synthetic clients and purchases at any scale, for trial refreshes and load tests.

Every value is derived from a hash of the seed, row id and column name, so the output is deterministic
regardless of partitioning or task retries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    get,
    initcap,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import ordered_window, row_number
from tillhouse.sources.csv import write_csv
from tillhouse.sources.scratch import materialize

DEFAULT_SEED = 42
DEFAULT_PERIOD = (date(2022, 1, 1), date(2024, 12, 31))

# The shop's markets, catalogue and price range.
COUNTRIES = ("USA", "Canada", "UK", "Germany", "France", "Australia")
PRODUCTS = (
    "Laptop",
    "Phone",
    "Tablet",
    "Headphones",
    "Monitor",
    "Keyboard",
    "Mouse",
    "Webcam",
    "Speaker",
    "Charger",
)
LEAST_CENTS, GREATEST_CENTS = 1_000, 100_000

# Names are built from syllables, and email addresses use reserved example domains.
_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfklmnrstvz" for vowel in "aeiou"
)
_DOMAINS = ("example.com", "example.net", "example.org")


def generate_clients(
    spark: SparkSession,
    count: int,
    seed: int = DEFAULT_SEED,
    period: tuple[date, date] = DEFAULT_PERIOD,
) -> DataFrame:
    """Generate clients with ids 1 to `count` and uniformly distributed sign-up dates and countries."""
    name_columns = {
        "given": _random_word(seed, "given", 2),
        "family": _random_word(seed, "family", 3),
    }
    with_names = spark.range(1, count + 1).withColumns(name_columns)
    return with_names.select(
        col("id").alias("client_id"),
        initcap(concat_ws(" ", "given", "family")).alias("name"),
        concat(
            "given",
            lit("."),
            "family",
            "id",
            lit("@"),
            _random_choice(seed, "domain", _DOMAINS),
        ).alias("email"),
        _random_date(seed, "date_inscription", period).alias("date_inscription"),
        _random_choice(seed, "country", COUNTRIES).alias("country"),
    )


def generate_purchases(
    clients: DataFrame,
    count: int,
    seed: int = DEFAULT_SEED,
    period: tuple[date, date] = DEFAULT_PERIOD,
) -> DataFrame:
    """Generate purchases with ids 1 to `count` for uniformly sampled clients, or no rows if `clients` is empty."""
    # Client ids are not contiguous, so sample by row number instead.
    client_index = materialize(
        ordered_window(
            clients.select("client_id"), order_by=["client_id"], place=row_number()
        )
    )
    n_clients = client_index.count()
    purchase_ids = clients.sparkSession.range(1, count + 1 if n_clients else 1)
    purchases = purchase_ids.withColumn(
        "place", _draw(seed, "client_id", max(n_clients, 1)) + 1
    )
    return lookup_join(purchases, client_index, ["place"], spread_by="id").select(
        col("id").alias("purchase_id"),
        "client_id",
        _random_date(seed, "date_purchase", period).alias("date_purchase"),
        (
            (_draw(seed, "amount", GREATEST_CENTS - LEAST_CENTS + 1) + LEAST_CENTS)
            / 100
        ).alias("amount"),
        _random_choice(seed, "product", PRODUCTS).alias("product"),
    )


def write_delivery(
    spark: SparkSession, folder: str, n_clients: int, n_purchases: int, seed: int
) -> None:
    """Replace `clients.csv` and `purchases.csv` in a folder. The buyers are drawn from the clients as written."""
    clients = write_csv(
        generate_clients(spark, n_clients, seed), f"{folder}/clients.csv"
    )
    write_csv(generate_purchases(clients, n_purchases, seed), f"{folder}/purchases.csv")


def _draw(seed: int, salt: str, n_outcomes: int) -> Column:
    return pmod(xxhash64(lit(f"{seed}/{salt}"), "id"), lit(n_outcomes))


def _random_choice(seed: int, salt: str, values: Sequence[str]) -> Column:
    return get(lit(list(values)), _draw(seed, salt, len(values)).cast("int"))


def _random_date(seed: int, salt: str, period: tuple[date, date]) -> Column:
    start_date, end_date = period
    return date_add(
        lit(start_date), _draw(seed, salt, (end_date - start_date).days + 1).cast("int")
    )


def _random_word(seed: int, salt: str, n_syllables: int) -> Column:
    return concat(
        *[_random_choice(seed, f"{salt}{i}", _SYLLABLES) for i in range(n_syllables)]
    )

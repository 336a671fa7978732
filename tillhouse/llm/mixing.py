"""Mix a corpus's sources to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source is repeated for a whole number of epochs, and the rest of
its target is sampled from the documents with the lowest seeded hashes (`draw`). A source's plan is thus two numbers
that any task can apply locally: texts are not shuffled, and no source is ever sorted or collected.
Only DataFrame functions are used, and per-source data stays in a DataFrame regardless of the number of sources.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.columns import quoted_column_names, unique_column_name
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.ordered import with_rank
from tillhouse.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLING_HASH_BITS = 36
_BITS_PER_PASS = 12

# Adds a `weight` column to a DataFrame with one row per `source` and its word count in `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda df: df.withColumn("weight", coalesce(*cases, lit(float(default))))


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    weight = get(lit([float(w) for w in weights]), (col("rank_no") - 1) % len(weights))
    return (
        lambda df: with_rank(df, [isnull("source"), "source"])
        .withColumn("weight", weight)
        .drop("rank_no")
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines the number of copies of each document in a corpus.

    `sources` holds each source's `source_size` and `target` in words. Each document is repeated `epochs` times,
    plus once more if its sampling hash is below `cutoff`.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each document's `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and words `taken`."""
        joined_df = lookup_join(self.sizes, self.sources, ["key"], spread_by="draw")
        copies = _copies(col("draw"), col("epochs"), col("cutoff"))
        sampled_words = (copies * col("size")).alias("taken")
        return joined_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            sampled_words,
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated according to the plan and all columns unchanged."""
        key_col, hash_col, plan_col, copy_col = (
            unique_column_name(self.docs, name)
            for name in ("key", "draw", "plan", "copy")
        )
        hashed_df = self.docs.withColumns(
            {key_col: _source_join_key(), hash_col: _draw(self.seed)}
        )
        plans_df = self.sources.select(
            col("key").alias(key_col), struct("epochs", "cutoff").alias(plan_col)
        )
        hot_keys = HotKeys(self.sizes.select(col("key").alias(key_col)), [key_col])
        joined_df = lookup_join(
            hashed_df, plans_df, [key_col], spread_by=hash_col, hot=hot_keys
        )
        copies = _copies(
            col(hash_col), col(plan_col)["epochs"], col(plan_col)["cutoff"]
        )
        exploded_df = joined_df.withColumn(
            copy_col, explode(array_repeat(lit(0), copies.cast("int")))
        )
        return exploded_df.select(*quoted_column_names(self.docs))


def plan_mixture(
    docs_df: DataFrame,
    weighting: Weighting,
    *,
    share: float,
    max_epochs: float,
    seed: int = 0
) -> Mixture:
    """Plan a mixture of `share` times the corpus's word count, capping each `source` at `max_epochs` epochs.

    Documents are never split, and each source ends up within half a document of its target. If the caps make
    the requested size unreachable, every source with a positive weight stops at its cap. The plan depends only
    on the rows and the seed, not on partitioning.

    Null text has zero words, and sources with no words are not sampled. A null source is treated as a distinct
    source. Rows with the same `doc_id` and `text` are counted separately and get the same number of copies.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes_df = materialize(
        docs_df.select(
            "doc_id",
            "source",
            _source_join_key().alias("key"),
            _draw(seed).alias("draw"),
            word_count.alias("size"),
        )
    )
    sources_df = materialize(
        weighting(
            sizes_df.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
        )
    )
    return Mixture(
        docs_df,
        sizes_df,
        _with_epochs_and_cutoff(water_fill(sources_df, share, max_epochs), sizes_df),
        seed,
    )


def water_fill(sources_df: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`: its `weight` times a common water level, clamped to its cap.

    Each iteration clamps the sources that exceed their cap and redistributes the excess to the rest by weight,
    raising the level. Iteration stops when no additional source is clamped.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_n_clamped = 0.0, None
    while True:
        is_clamped = weight * level > cap
        total_words, n_clamped, clamped_words, unclamped_weight, min_weight = (
            sources_df.agg(
                F.sum("source_size"),
                count_if(is_clamped),
                F.sum(when(is_clamped, cap).otherwise(0)),
                F.sum(when(~is_clamped, weight)),
                F.min(coalesce(weight, lit(-1))),
            ).first()
        )
        if min_weight is not None and min_weight < 0:
            raise ValueError("every source needs a weight of 0 or more")
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources_df.withColumn("target", least(weight * level, cap))
        level = max(level, (share * total_words - clamped_words) / unclamped_weight)
        prev_n_clamped = n_clamped


def _with_epochs_and_cutoff(sources_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add `epochs` and the hash `cutoff` below which a source's documents fill the rest of its target.

    The cutoff is found by radix selection: each pass resolves more bits from a bounded histogram of word counts.
    """
    target_words = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    plans_df = sources_df.select(
        "key",
        "source_size",
        "target",
        call_function("div", target_words, source_size).alias("epochs"),
        (target_words % source_size).alias("missing"),
        lit(0).cast("long").alias("cutoff"),
    )
    hot_keys = HotKeys(sizes_df, ["key"])
    words_needed = col("missing")
    for shift in range(_SAMPLING_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        unresolved_df = plans_df.filter(words_needed > 0).select(
            "key", "missing", "cutoff"
        )
        bucket = shiftright(col("draw") - col("cutoff"), shift)
        candidates_df = lookup_join(
            sizes_df, unresolved_df, ["key"], spread_by="draw", hot=hot_keys
        )
        candidates_df = candidates_df.filter(bucket.between(0, 2**_BITS_PER_PASS - 1))
        histogram_df = candidates_df.groupBy(
            "key", "missing", shiftleft(bucket, shift).alias("advance")
        ).sum("size")

        bucket_words = col("sum(size)")
        preceding_words = (
            F.sum(bucket_words).over(Window.partitionBy("key").orderBy("advance"))
            - bucket_words
        )
        remaining = col("left")
        boundary_df = histogram_df.withColumn(
            "left", words_needed - preceding_words
        ).filter((remaining >= 0) & (remaining < bucket_words))
        # The last pass resolves individual documents. Include the one at the cutoff if that is closer to the target.
        round_up = (lit(shift == 0) & (2 * remaining > bucket_words)).cast("long")
        updates_df = boundary_df.select(
            "key", "left", (col("advance") + round_up).alias("advance")
        )
        updated_plans_df = plans_df.join(updates_df, "key", "left").withColumns(
            {
                "cutoff": col("cutoff") + coalesce("advance", lit(0)),
                "missing": coalesce(remaining, lit(0)),
            }
        )
        plans_df = materialize(updated_plans_df.select(*plans_df.columns))
    return plans_df.drop("missing")


def _source_join_key() -> Column:
    """Build a non-null join key from `source`, so null sources also match in joins."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _draw(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )


def _copies(sampling_hash: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + (sampling_hash < cutoff).cast("long")

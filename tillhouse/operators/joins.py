"""Join a large table to a lookup table when the join keys may be skewed."""

import functools
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.columns import unique_column_name
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

SAMPLE_FRACTION = 0.01


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a materialized table, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def measured(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame so the join planner sees its actual size, unless it is already broadcastable.

    Spark estimates an aggregate or filter to be as large as its input, even if the result is far smaller, and
    would shuffle the other side of a join before runtime statistics correct the estimate.
    """
    return df if fits_broadcast(df) else materialize(df)


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to a batch's keys if they can be broadcast; otherwise return it unchanged.

    An anti or outer join cannot broadcast its preserved side, so prefiltering avoids shuffling the full table.
    """
    batch_keys = batch.select(key)
    return (
        table.join(batch_keys, key, "left_semi")
        if fits_broadcast(batch_keys)
        else table
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would fill over half an average partition. `partitions` defaults to the shuffle setting.

    Hot keys are detected lazily and cached, so several joins on the same key can reuse them. Key frequencies
    are estimated from a sample, which affects only load balancing, not results.
    """

    table: DataFrame
    keys: Sequence[str]
    partitions: int | None = None

    @functools.cached_property
    def parts_by_hash(self) -> dict[int, int]:
        """Map the hash of each hot key to its number of salt buckets."""
        # At most this many keys can each fill over half a partition.
        max_hot_keys = 2 * (
            self.partitions or get_shuffle_partitions(self.table.sparkSession)
        )
        sample = self.table.sample(SAMPLE_FRACTION, seed=0).select(
            xxhash64(*self.keys).alias("key")
        )
        top_counts = dict(
            sample.rollup("key").count().orderBy(desc("count")).take(max_hot_keys + 1)
        )
        threshold = max(top_counts.pop(None, 0) / max_hot_keys, 1)
        return {
            key: math.ceil(2 * count / threshold)
            for key, count in top_counts.items()
            if count > threshold
        }

    def parts(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        key_hash = xxhash64(*self.keys)
        hashes, salt_counts = (
            from_json(lit(json.dumps(list(values))), "array<long>")
            for values in (self.parts_by_hash, self.parts_by_hash.values())
        )
        return when(
            key_hash.isin(*self.parts_by_hash),
            map_from_arrays(hashes, salt_counts)[key_hash],
        ).otherwise(1)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `facts` to avoid skew.

    A lookup table within the broadcast threshold uses a plain join, which does not shuffle the facts. Otherwise,
    rows with a hot key are salted by a hash of `spread_by`, a column that must vary within the key, and only the
    lookup rows for those keys are replicated per salt value. Null keys are salted like any other. `hot` may be
    computed from a cheaper table with the same keys; by default `facts` is sampled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    hot = hot or HotKeys(facts, keys)
    if fits_broadcast(lookup) or not hot.parts_by_hash:
        return facts.join(lookup, list(keys), how)
    salt_col = unique_column_name(facts, "salt")
    n_salts = hot.parts()
    salted_facts = facts.withColumn(salt_col, pmod(F.hash(spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)

"""Find all pairs of strings within edit distance 1, using blocking to avoid an all-pairs comparison.

Two distinct strings are one edit apart exactly when they match on both sides of one position in the longer one.
Each string therefore gets blocking keys (`frame`): hashes of the prefix and suffix around a masked segment. A first
pass with a few wide segments per string prunes most candidates. Only segments with a shared key are subdivided,
down to single positions, where a shared prefix and suffix imply a match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.dedup import find_duplicate_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_INITIAL_SEGMENT_COUNT = 3
_REFINEMENT_SEGMENT_COUNT = 24


def find_pairs_within_one_edit(
    df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return `id_a` < `id_b`, `text_a` and `text_b` for row pairs with a Levenshtein distance of at most 1."""
    rows = df.select(col(id_column).alias("id"), col(text_column).alias("text"))
    texts = materialize(rows.groupBy("text").agg(count("*").alias("copies")))
    exact_matches = texts.filter(col("copies") > 1).select(
        col("text").alias("left"), col("text").alias("right")
    )
    pairs = materialize(
        _find_one_edit_text_pairs(texts.select("text")).unionByName(exact_matches)
    )

    def select_join_side(side: str) -> DataFrame:
        return rows.select(
            col("text").alias(side), struct("id", "text").alias(f"{side}_row")
        )

    with_left = lookup_join(
        select_join_side("left"), pairs, ["left"], spread_by="left_row"
    )
    # Duplicate strings make the next join fan out, so partitioning by input size alone would give too few tasks.
    with_left = with_left.repartition(
        get_shuffle_partitions(df.sparkSession), "left_row"
    )
    row_pairs = lookup_join(
        with_left, select_join_side("right"), ["right"], spread_by="left_row"
    )
    unique_pairs = row_pairs.filter(
        (col("left") != col("right")) | (col("left_row.id") < col("right_row.id"))
    )
    low = least("left_row", "right_row")
    high = greatest("left_row", "right_row")
    return unique_pairs.select(
        low["id"].alias("id_a"),
        high["id"].alias("id_b"),
        low["text"].alias("text_a"),
        high["text"].alias("text_b"),
    )


def _find_one_edit_text_pairs(texts: DataFrame) -> DataFrame:
    """Return pairs `left` < `right` of distinct strings with an edit distance of exactly 1."""
    length = F.length("text")
    # Segment offsets refer to the longer string of a pair, which has the same length as this one or one more.
    expanded = texts.withColumn("longer", explode(array(length, length + 1)))
    segments = _find_candidate_segments(
        expanded.withColumns({"start": lit(0), "end": col("longer")}),
        _INITIAL_SEGMENT_COUNT,
    )
    while not segments.filter(col("end") - col("start") > 1).isEmpty():
        segments = _find_candidate_segments(segments, _REFINEMENT_SEGMENT_COUNT)
    left, right = (
        segments.select("frame", col("text").alias(side)) for side in ("left", "right")
    )
    # Blocking keys are hashes and may collide, so verify the edit distance.
    is_match = (col("left") < col("right")) & (levenshtein("left", "right", 1) == 1)
    return (
        lookup_join(left, right, ["frame"], spread_by="left")
        .filter(is_match)
        .select("left", "right")
        .distinct()
    )


def _find_candidate_segments(segments: DataFrame, n_parts: int) -> DataFrame:
    """Split each segment into `n_parts`, and materialize those that share a blocking key with another string."""
    start, end = col("start"), col("end")
    bounds = [
        start + ((end - start) * (col("part") + offset) / n_parts).cast("int")
        for offset in (0, 1)
    ]
    subsegments = (
        segments.withColumn("part", explode(sequence(lit(0), lit(n_parts - 1))))
        .select("text", "longer", bounds[0].alias("start"), bounds[1].alias("end"))
        .filter(start < end)
        .withColumn(
            "frame",
            xxhash64(
                "longer",
                start,
                F.left("text", start),
                F.right("text", col("longer") - end),
            ),
        )
    )
    shared_keys = materialize(
        find_duplicate_keys(subsegments, ["frame"]).select("frame")
    )
    return materialize(
        lookup_join(subsegments, shared_keys, ["frame"], "left_semi", spread_by="text")
    )

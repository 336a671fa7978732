"""Build packed training windows from raw documents: quality filtering, exact and near dedup, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except
the last preserves the input schema. See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import exact_dedup, queries, simhash
from tillhouse.sources.scratch import create_scratch_dir, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return queries.quality_classifier(spark, docs, sf_dir).keep_good(
        docs, queries.MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id in each group."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row zero, one or two times according to the source mixture. Copies keep the original id."""
    return queries.plan_source_mixture(docs).documents()


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into windows and return one row per packed piece."""
    return queries.pack_and_list_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = queries.load(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

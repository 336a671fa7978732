"""Predefined jobs that apply each operator to a full table. Each takes a Spark session and the input table folder."""

import hashlib
import itertools
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    inline,
    lower,
    lpad,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import (
    chat,
    exact_dedup,
    mixing,
    neighbours,
    packing,
    simhash,
    token_files,
    warc,
)
from tillhouse.llm.batches import Batches, map_batches, to_batches
from tillhouse.llm.quality import QualityClassifier
from tillhouse.llm.tokens import vocabulary_path
from tillhouse.llm.toxicity import SubwordClassifier
from tillhouse.llm.training import in_fold
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, create_scratch_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# (held-out fold, number of folds) for each classifier. Held-out labels are excluded from training.
TOXICITY_HOLDOUT = (0, 5)
QUALITY_HOLDOUT = (2, 4)
MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7

# Use a fixed capture timestamp, because the pages table has none.
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def conversation_digests(
    turns: DataFrame, section_turns: int = chat.TURNS_PER_SECTION, **options
) -> DataFrame:
    """Format conversations and hash the output, so that the turns and the loss mask can be verified from it alone.

    `turns_sha256` hashes the turns parsed back from the formatted text, each as role, newline, text, newline.
    `loss_chars` and `loss_sha256` cover the decoded tokens selected by the loss mask, i.e. the assistant's text.
    """
    path = vocabulary_path(BYTE_VOCABULARY)
    template = chat.ChatTemplate()

    def iter_parts(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for conv_id, _, _, text, ids, mask in zip(*batch.columns):
                yield conv_id.as_py(), text.as_py(), len(ids), ids.values.filter(
                    mask.values
                ).to_numpy().tolist()

    def compute_digests(batches: Batches) -> Iterator[tuple]:
        for conv_id, conversation in itertools.groupby(
            iter_parts(batches), itemgetter(0)
        ):
            tokenizer, _ = chat.chat_tokenizer(path, template)
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_tokens = 0
            for _, text, n_ids, loss_ids in conversation:
                parsed = template.parse(text)
                loss_text = template.unescape(
                    tokenizer.decode(loss_ids, skip_special_tokens=False)
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in parsed).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(parsed)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
                n_tokens = n_tokens + n_ids
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_tokens

    def digest_partition(batches: Batches) -> Batches:
        return to_batches(
            compute_digests(batches), _CONVERSATION_DIGEST_SCHEMA, lambda row: 0
        )

    # Hashing is order-dependent, so conversations formatted across several tasks are repartitioned and sorted.
    keyed = turns.select(
        "conv_id", "turn", "role", "text", concat_ws("", "conv_id").alias("key")
    )
    multi_section_keys = materialize(
        keyed.where(chat.section_of_turn(section_turns) != 0).select("key").distinct()
    )
    options |= {
        "template": template,
        "train_end_marker": False,
        "section_turns": section_turns,
    }
    unsplit, sections = (
        chat.format_conversations(
            lookup_join(keyed, multi_section_keys, ["key"], how, spread_by="turn"),
            path,
            **options,
        )
        for how in ("left_anti", "left_semi")
    )
    formatted = unsplit.union(
        sections.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        )
    )
    return map_batches(
        formatted, digest_partition, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )


def pack_and_list_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token windows and return one row per piece, with a checksum of its packed token ids."""
    windows = packing.pack_documents(
        docs, vocabulary_path(WORD_VOCABULARY), capacity=2048, end_id=1, max_piece=512
    )

    def with_checksum(piece: Column) -> Column:
        ids = substring(
            "ids",
            (4 * piece["offset"] + 1).cast("int"),
            (4 * piece["length"]).cast("int"),
        )
        return piece.withField("ids_crc32", crc32(ids))

    pieces = windows.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return the window and offset of every piece."""
    return pack_and_list_pieces(load(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the `held_out` fold."""
    docs = load(spark, folder, "documents")
    model = SubwordClassifier.fit(
        docs, _load_training_labels(spark, folder, "toxic", TOXICITY_HOLDOUT)
    )
    return _select_predictions(model.score(docs), TOXICITY_HOLDOUT, MIN_TOXICITY)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = load(spark, folder, "embeddings")
    return neighbours.nearest_by_inner_product(
        vectors, vectors.where(col("vec_id") % 20 == 0), 20
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and return each record's metadata, read back via the index."""
    root = create_scratch_dir(spark, "archives")
    streams = warc.write_archives(
        load(spark, folder, "pages"),
        f"{root}/streams",
        captured_at=CAPTURED_AT,
        level=1,
    )
    first_failure = (
        warc.normalise_archives(streams, f"{root}/indexed")
        .where(col("error").isNotNull())
        .first()
    )
    if first_failure:
        raise warc.MalformedRecordError(
            f"{first_failure.source}: {first_failure.error}"
        )
    records = warc.read_records(warc.read_index(spark, f"{root}/indexed"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return exact_dedup.find_duplicate_groups(load(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(load(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def plan_source_mixture(docs: DataFrame) -> mixing.Mixture:
    """Plan a mixture of 1.5x the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs each."""
    return mixing.plan_mixture(
        docs, mixing.round_robin_weights([3, 1, 2]), share=1.5, max_epochs=2
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the mixture."""
    report = plan_source_mixture(load(spark, folder, "documents")).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityClassifier:
    """Train a quality classifier on `docs`, excluding the labels in the held-out fold."""
    return QualityClassifier.fit(
        docs, _load_training_labels(spark, folder, "quality", QUALITY_HOLDOUT)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, using rules trained without the `held_out` fold."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return _select_predictions(
        quality_classifier(spark, docs, folder).with_score(docs),
        QUALITY_HOLDOUT,
        MIN_QUALITY,
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, then read them back and return each one's offset, token count and checksum."""
    docs = load(spark, folder, "documents")
    corpus = token_files.write_corpus(
        docs,
        create_scratch_dir(spark, "tokens"),
        vocabulary_path(BYTE_VOCABULARY),
        end_id=0,
    )
    return corpus.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    return (
        load(spark, folder, "labels")
        .where(~in_fold(*holdout))
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )

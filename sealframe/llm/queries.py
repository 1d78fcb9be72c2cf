"""Queries that run each operator on a full table in a data folder and return a verifiable report.

Large outputs, such as cleaned texts and token ids, are reported by their size and digest.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealframe.llm import (
    bpe,
    capture_index,
    chat,
    decontamination,
    embeddings,
    language_model,
    sharding,
    simhash,
    substrings,
    toxicity,
    warc,
)
from sealframe.llm.frames import checkpoint_to_storage
from sealframe.llm.vocabulary import Vocabulary
from sealframe.sources.inputs import Folders, read_location, get_table_location
from sealframe.sources.scratch import new_scratch_path

SHARDS = 24

# Storage overhead per record in bytes, on top of its text.
_RECORD_OVERHEAD = 8

# Documents are split into folds by id. Each model holds out one fold for evaluation.
_FOLDS = 5
_TOXICITY_FOLD = 0
_LANGUAGE_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return read_location(spark, get_table_location(spark, data_dir, name))


def token_round_trip(
    spark: SparkSession, data_dir: Folders, ranks: str | None = None
) -> DataFrame:
    """Encode each document with the vocabulary in the file `ranks`, then decode the token ids."""
    vocabulary = Vocabulary.read(ranks)
    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(bpe.pack_token_ids("token_ids")).alias("ids_sha256"),
        _sha256(bpe.decode("token_ids", vocabulary)).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report each document's overlap with the benchmark, and which items it matches."""
    report_df = decontamination.measure_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join(sorted_item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format conversations as training examples, and report their parsed turns and loss text."""
    examples_df = chat.expand_replies(turns_df, keep_unanswered=True).select(
        "conv_id",
        F.when(F.col("is_last"), chat.parse_turns(F.col("text"))).alias("turns"),
        F.struct("example_no", chat.extract_trained_text().alias("text")).alias(
            "trained"
        ),
        F.length("text").alias("chars"),
    )
    conversations_df = examples_df.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return conversations_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _sha256("trained").alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def repeated_passages(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Remove duplicate passages from all documents, and report the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"[\x09-\x0D]\s*| \s+", " ")
    )
    return substrings.remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalized_text).alias("kept_sha256"),
        F.size("repeats").alias("n_repeats"),
    )


def document_shards(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Assign documents to equal-size shards by language, source and length; colocate duplicates."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    dimensions = ["lang", "source", "n_chars"]
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        *dimensions,
        (F.length(text_bytes).cast("long") + _RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    sharded_df = sharding.assign_shards(
        checkpoint_to_storage(metadata_df),
        dimensions,
        "size",
        shards=SHARDS,
        group_column="text_hash",
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def training_labels(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Read the toxicity training labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").where(~_in_fold(_TOXICITY_FOLD))


def toxicity_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Score every document for toxicity, and flag whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _in_fold(_TOXICITY_FOLD).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Score every document with an n-gram model trained on all but the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language_model.train(docs.where(~_in_fold(_LANGUAGE_FOLD)))
    return language_model.score(docs, model).select(
        "doc_id",
        _in_fold(_LANGUAGE_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages with the current timestamp, read them back and return the merged index."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    manifest = warc.write_archives(
        pages_df, archive_dir, F.lit(datetime.datetime.now(datetime.UTC))
    )
    index_df = capture_index.build_capture_index(
        warc.read_archives(manifest, with_payloads=False)
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index_df.select(*record_columns, "url_key", "capture_no")


def simhash_groups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group near-duplicate embeddings, and flag one representative to keep per group."""
    groups_df = embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return groups_df.withColumn("kept", F.expr("vec_id <=> component_id"))


def _in_fold(fold: int) -> Column:
    """Return whether `doc_id` belongs to a fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)

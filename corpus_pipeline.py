"""Clean a raw document corpus and tokenize it for training.

    spark-submit --py-files sealframe.zip corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains the `documents`, `labels` and `benchmark` tables. Each stage takes the session,
the previous stage's output, and that directory. Its result is checkpointed to shared storage, so
losing an executor never causes an earlier stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sealframe.llm import bpe, decontamination, simhash, substrings, toxicity
from sealframe.llm.frames import checkpoint_to_storage
from sealframe.llm.queries import read_corpus_table, training_labels
from sealframe.llm.vocabulary import Vocabulary
from sealframe.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, training_labels(spark, sf_dir)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping the first document in each cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and update `n_chars`."""
    return substrings.with_repeats_removed(docs, length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap too much with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `n_tokens` and `token_ids`."""
    encoded = bpe.encode(docs, Vocabulary.read())
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table.

    Edge cases are handled by each stage's operator. Overall, texts with no words collapse to one
    row, as do duplicate rows; null ids and extra columns pass through; and empty input produces
    empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )

"""Pipeline that converts raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Its output is checkpointed to
Parquet before the next stage starts, so losing an executor never requires recomputing earlier stages.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless import build_session
from echoless.llm.decontamination import drop_contaminated
from echoless.llm.jaccard_join import drop_near_duplicates
from echoless.llm.language import LanguageProfiles, keep_languages
from echoless.llm.queries import load_benchmark_items, read_table, build_training_pieces
from echoless.llm.sanitization import with_sanitized
from echoless.llm.scratch import store
from echoless.sources.folders import create_scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents, then drop documents with no letters or no matching profile."""
    return keep_languages(docs.select(*DOCUMENT_COLUMNS), LanguageProfiles.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), load_benchmark_items(spark, sf_dir)
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the words that reveal it, and recompute ``n_chars``. No documents are dropped."""
    sanitized_df = with_sanitized(docs.select(*DOCUMENT_COLUMNS))
    return sanitized_df.select(
        "row.doc_id",
        "text",
        "row.lang",
        "row.source",
        F.length("text").cast("long").alias("n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 2,048-token sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequence segments.

    The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in other columns are
    preserved, extra columns are dropped, and long texts are never truncated. The result is empty if the table is
    empty or has no ``lang`` labels to train on.
    """
    docs = read_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = store(stage(spark, docs, sf_dir), folder / "rows")
        if previous_folder:
            previous_folder.discard_if_own()
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )

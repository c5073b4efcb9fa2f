"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last returns rows of ``docs`` with all columns
unchanged, including extra columns. All stages return an empty result for empty input and process
full texts without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickwright.llm.corpus import read_corpus_table
from tickwright.llm.decontamination import decontaminate
from tickwright.llm.jaccard_join import drop_near_duplicates
from tickwright.llm.mixing import materialize_mix
from tickwright.llm.quality_classifier import filter_by_quality
from tickwright.llm.queries import build_standard_mix, write_and_index_tokens
from tickwright.session import build_session
from tickwright.sources.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects: junk, gibberish, toxic, null or blank text.

    Documents exactly on the decision boundary (probability 0.5) are kept.
    """
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, and drop rows with null IDs.

    The 0.75 similarity threshold is inclusive. If rows share an ID, the maximum text value is used.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) whole documents to match the source weights.

    Rows with a null ID or no words are dropped. Ties go to the source that sorts first.
    """
    return materialize_mix(docs, build_standard_mix(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location."""
    return write_and_index_tokens(docs, token_folder)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(
    spark: SparkSession, sf_dir: str, *, token_folder: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Token files are written to ``token_folder``, by default a new directory in shared storage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for name, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, token_folder)


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument(
        "tokens", help="new folder for the token files and their list of documents"
    )
    args = parser.parse_args()
    index_df = run(
        build_session("corpus-pipeline"), args.tables, token_folder=args.tokens
    )
    index_df.write.parquet(f"{args.tokens}/documents")


if __name__ == "__main__":
    main()

"""From raw documents to token files: quality, near duplicates, benchmark text, mixing, encoding.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes what the one before kept. Its result is written as Parquet and read again, so a
lost executor never costs more than part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgermill import get_session
from ledgermill.llm.corpus import read_table
from ledgermill.llm.decontamination import Decontaminator
from ledgermill.llm.jaccard import JaccardJoin
from ledgermill.llm.queries import train_quality_model, plan_mix, write_and_check_tokens
from ledgermill.sources.scratch import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their labels in ``sf_dir``.

    Null text is treated as empty, and duplicate rows score the same. With no labels, all rows are kept.
    """
    return train_quality_model(docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id of each group of near duplicates or repeated rows. Texts without words all stay."""
    return JaccardJoin(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).remove_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mixture weights, emitting each document zero to three times with its original ID.

    Documents with no words are dropped, null counts as one source, and duplicate rows are separate documents.
    """
    return plan_mix(docs).whole_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the token files and return their contents for each input row, including duplicates.

    Null text is encoded as just the end-of-text token.
    """
    return write_and_check_tokens(docs, destination)


# Every stage except the last preserves its input columns. Empty input produces empty output.
STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes to ``<output_dir>/<stage name>``, and token files go to ``<output_dir>/token_files``.
    If ``output_dir`` is omitted, output is stored in the shared scratch directory until the application ends.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = (
            {"destination": f"{output_dir}/token_files"}
            if stage is write_tokens
            else {}
        )
        result = stage(spark, docs, sf_dir, **options)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token files for training."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the stages' results and the token files"
    )
    arguments = parser.parse_args()
    print(
        f"{run(get_session(), arguments.corpus, arguments.output).count()} documents written"
    )

"""Build a training sequence packing plan from raw documents using the `ripplefeed.llm` operators.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet, by default in the shared
work directory, so losing an executor recomputes part of one stage at most. All stages but the last preserve their
input columns. The first stage drops null and empty texts, and the third drops duplicate rows; each operator's
module documents how it handles them when a stage is used alone.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.llm import line_dedup, pii, quality, simhash
from ripplefeed.llm.plans import pack_documents, read_table
from ripplefeed.session import build_session
from ripplefeed.sources.tables import InputTables
from ripplefeed.workspace import get_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy."""
    return quality.filter_by_quality(docs, quality.STANDARD_POLICY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in only one document."""
    return _recompute_n_chars(
        line_dedup.LineIndex(get_work_folder(spark)).rewrite(docs, insert=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders."""
    return _recompute_n_chars(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents.parquet` in `sf_dir` and return the final stage's output.

    Each stage writes to its own subdirectory of `output_dir`, which appears only when the stage is complete. Rerunning
    with the same `output_dir` resumes after the last completed stage, or raises `ValueError` if the input files have
    changed. The packed sequences reference the texts in the `pii` stage's output.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = get_work_folder(spark, output_dir)
    if output_dir:
        _validate_input_version(output, InputTables(spark, sf_dir).edition("documents"))
    for name, stage in STAGES:
        if not (output / name).exists():
            with output.draft() as staging:
                stage(spark, docs, sf_dir).write.parquet(staging.path)
                staging.publish_as(output / name)
        docs = spark.read.parquet((output / name).path)
    return docs


def _validate_input_version(output: Folder, edition: str) -> None:
    version_file = output / "input.json"
    if not version_file.exists() and not any(
        (output / name).exists() for name, _ in STAGES
    ):
        output.publish_json(version_file.name, edition)
    elif not version_file.exists() or version_file.read_json() != edition:
        raise ValueError(f"{output.path} belongs to a run on other documents")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="folder for the stages' results; give it again to continue a stopped run",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    options = parser.parse_args()
    run(build_session(options.master), options.data, options.output)


if __name__ == "__main__":
    main()

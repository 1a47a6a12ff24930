"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <token folder>

Each stage takes the session, the output of the previous stage, and the input table directory. All stages
except the last return rows of their input with its schema unchanged. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fieldtally.llm.decontamination import drop_contaminated
from fieldtally.llm.mixing import resample_documents
from fieldtally.llm.near_duplicates import drop_near_duplicates
from fieldtally.llm.quality_rules import drop_low_quality
from fieldtally.llm.queries import (
    LANGUAGE_MIXTURE,
    export_tokens,
    select_language_examples,
    read_corpus_table,
)
from fieldtally.scratch import materialize, new_folder
from fieldtally.session import SPARK_CONF
from fieldtally.sinks.versioned import VersionedTable, read_published


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of duplicate rows or exact and near-duplicate texts. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the language weights, or uniformly if no document is labelled. Texts without words are dropped."""
    return resample_documents(
        docs,
        select_language_examples(docs, read_corpus_table(spark, sf_dir, "labels")),
        LANGUAGE_MIXTURE,
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write every row to token files and return their index. A null text is encoded as just the end token."""
    return export_tokens(docs, token_folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_languages),
    ("token_files", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Stage outputs are committed to ``work_folder``, which defaults to a new directory under the shared
    checkpoint directory. Rerunning with the same folder skips committed stages; the token files are
    always written. Use a new folder if the input tables or the stages have changed.
    """
    work_folder = work_folder or new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    *selection_stages, (last_name, last_stage) = STAGES
    for name, stage in selection_stages:
        stage_table = VersionedTable(spark, f"{work_folder}/{name}")
        if not stage_table.exists:
            stage_table.replace(stage(spark, docs, sf_dir), tables=sf_dir)
        elif (tables := stage_table.version.notes["tables"]) != sf_dir:
            raise ValueError(
                f"{work_folder} belongs to a run over {tables}, not {sf_dir}."
            )
        docs = stage_table.read()
    return materialize(last_stage(spark, docs, sf_dir, token_folder), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "token_folder", help="folder for the token files and their manifest"
    )
    parser.add_argument(
        "--work-folder",
        help="shared folder for the stages' results; name it again to resume",
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=SPARK_CONF)
        .getOrCreate()
    )
    work_folder = args.work_folder or new_folder(spark, "corpus")
    print(f"If this run stops, resume it with --work-folder {work_folder}", flush=True)
    index_df = run(spark, args.tables, args.token_folder, work_folder)
    for name, _ in STAGES[:-1]:
        stage_df = read_published(spark, f"{work_folder}/{name}")
        print(f"{name} kept {stage_df.count():,} documents.")
    n_documents, n_tokens = index_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(
        f"Wrote {n_tokens:,} tokens of {n_documents:,} documents to {args.token_folder}."
    )


if __name__ == "__main__":
    main()

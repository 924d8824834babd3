"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's materialized
output and ``sf_dir`` is the corpus table directory. All but the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.llm.near_duplicates import drop_near_duplicates
from playstrata.llm.packing import pack_documents
from playstrata.llm.quality import fit_quality_model
from playstrata.llm.queries import DECISION_THRESHOLD
from playstrata.llm.repeats import remove_repeats
from playstrata.llm.secret_scan import SecretScanner
from playstrata.llm.tables import read_documents, read_table
from playstrata.llm.vocabularies import (
    BYTE_BPE_FILE,
    BYTE_BPE_RANKS_FILE,
    resolve_tokenizer_path,
)
from playstrata.session import build_session
from playstrata.sources.scratch import materialize, materialize_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on its labelled subset.

    Null text is scored as empty, and duplicate rows get the same score. If there are no labels,
    all rows are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= DECISION_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest doc_id per group.

    Null, empty and blank texts form a single group. Rows with a null doc_id are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any 200-byte substring that appears more than once.

    All rows are kept, even if their text becomes empty (e.g. duplicate rows). Null text stays null.
    """
    deduplicated = remove_repeats(docs.select(F.struct("*").alias("row"), "text"))
    rows = deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return _recompute_char_count(rows.select("row.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text. All rows are kept, and null and empty texts are unchanged."""
    scanner = SecretScanner(spark, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    return _recompute_char_count(docs.withColumn("text", scanner.redact("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the chunks with their token IDs.

    Null or empty text produces only the separator token.
    """
    return pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output.

    Each stage is checkpointed as Parquet in the shared scratch directory, so losing an executor
    only requires recomputing part of one stage. Only the final output is retained.
    """

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        *upstream_stages, (_, final_stage) = PIPELINE_STAGES
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_steps(spark, run_stages)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder to store the pieces in"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()

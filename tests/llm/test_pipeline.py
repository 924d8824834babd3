import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playstrata.sources.scratch import materialize
from tests.llm.corpus import (
    replace_words,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(1000, 60)

# The low-quality documents and the credential are synthetic test data.
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)} | {
    60: generate_text(60, 40_000),
    61: None,
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 120).upper().replace(" ", "!!! ")
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: replace_words(CLEAN_DOCS[1], 1, 1), 202: ""}
SHARED_PASSAGE_DOCS = {
    300: f"{generate_text(300, 200)}:{SHARED_PASSAGE}",
    301: f"{generate_text(301, 200)};{SHARED_PASSAGE}",
}
DOCS_WITH_SECRETS = {400: f"{generate_text(400, 120)} password = not.a.real.password"}


def write_input_tables(spark, input_dir, rows, labels) -> str:
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "repeats", F.lit("theirs")
    )
    docs_df.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | SHARED_PASSAGE_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (2, CLEAN_DOCS[2]),
        (None, CLEAN_DOCS[3]),
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 3
    ] + [(0, None)]
    return write_input_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, corpus_dir, library_tokenizer
):
    docs_df = raw_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    trimmed_docs = {
        doc_id: text.removesuffix(SHARED_PASSAGE)
        for doc_id, text in SHARED_PASSAGE_DOCS.items()
    }
    redacted_docs = {
        400: DOCS_WITH_SECRETS[400].replace("not.a.real.password", "<redacted>")
    }
    expected_by_stage = [
        CLEAN_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | DOCS_WITH_SECRETS
        | {None: CLEAN_DOCS[3]},
        CLEAN_DOCS | SHARED_PASSAGE_DOCS | DOCS_WITH_SECRETS,
        CLEAN_DOCS | trimmed_docs | DOCS_WITH_SECRETS,
        CLEAN_DOCS | trimmed_docs | redacted_docs,
    ]
    for (_, stage), expected_texts in zip(
        corpus_pipeline.PIPELINE_STAGES, expected_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == raw_df.dtypes and {row.repeats for row in rows} == {
            "theirs"
        }
        assert {row.doc_id: row.text for row in rows} == expected_texts
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)

    pieces = (
        corpus_pipeline.run(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    separator = library_tokenizer.decode([0])
    expected_decoded = "".join(
        (text or "") + separator for _, text in sorted(expected_by_stage[-1].items())
    )
    assert library_tokenizer.decode(ids) == expected_decoded


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )

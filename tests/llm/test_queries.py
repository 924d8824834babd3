"""Check each job against a simple reference or expected properties on the standard input tables."""

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from playstrata.llm import queries
from tests.llm.corpus import values_by_id


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def token_ids(texts, library_tokenizer) -> dict[int, list[int]]:
    return {
        doc_id: library_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def run_duckdb_query(data_dir: str, table: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return sorted(connection.execute(query).fetchall())


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 4, 2, 0.93),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, data_dir, texts, job, label, folds, fold, accuracy
):
    rows_by_id = {row.doc_id: row for row in job(spark, data_dir).collect()}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= 0.3)
    label_rows = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    pairs = [
        (rows_by_id[label_row["doc_id"]], label_row[label]) for label_row in label_rows
    ]
    assert (
        np.mean(
            [row.predicted == true_label for row, true_label in pairs if row.held_out]
        )
        >= accuracy
    )


def test_top_inner_products(spark, data_dir):
    actual = sorted(map(tuple, queries.top_inner_products(spark, data_dir).collect()))
    assert actual == run_duckdb_query(
        data_dir, "embeddings", queries.TOP_INNER_PRODUCTS_SQL
    )


def test_url_verdicts(spark, data_dir):
    rows = sorted(queries.url_verdicts(spark, data_dir).collect())
    listed_verdicts = [(*row[:4], row.verdict if row.rule else None) for row in rows]
    assert listed_verdicts == run_duckdb_query(
        data_dir, "pages", queries.LISTED_URL_VERDICTS_SQL
    )
    unlisted_verdicts = {
        (row.verdict, bool(row.mined_rule)) for row in rows if not row.rule
    }
    assert unlisted_verdicts == {("allow", False), ("block", True)}


def test_token_round_trip(spark, data_dir, texts, token_ids):
    assert sorted(map(tuple, queries.token_round_trip(spark, data_dir).collect())) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in token_ids.items()
    ]


def test_secret_spans(spark, data_dir, texts):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    rows = queries.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        serialized_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in rules
        )


def test_packed_pieces(spark, data_dir, token_ids):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        ids = np.array([*token_ids[piece.doc_id], 0], "<u4")[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(ids.tobytes())
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})


def test_near_duplicate_classes(spark, data_dir, texts):
    cluster_ids = values_by_id(
        queries.near_duplicate_classes(spark, data_dir), "class_id"
    )
    num_distinct_texts = len(set(texts.values()))
    assert len(set(zip(texts.values(), cluster_ids, strict=True))) == num_distinct_texts
    assert 0.8 * num_distinct_texts < len(set(cluster_ids)) < num_distinct_texts


def test_repeat_removal(spark, data_dir, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    window_hashes = [
        [hash(data[i : i + 200]) for i in range(len(data) - 199)]
        for data in encoded_texts
    ]
    _, inverse_indices, counts = np.unique(
        [value for doc_hashes in window_hashes for value in doc_hashes],
        return_inverse=True,
        return_counts=True,
    )
    duplicate_masks = np.split(
        counts[inverse_indices] > 1,
        np.cumsum([len(doc_hashes) for doc_hashes in window_hashes]),
    )
    expected = []
    for doc_id, data, duplicate_mask in zip(texts, encoded_texts, duplicate_masks):
        removal_mask = np.zeros(len(data), bool)
        for start in np.flatnonzero(duplicate_mask):
            removal_mask[start : start + 200] = True
        retained_digest = sha256(
            np.frombuffer(data, np.uint8)[~removal_mask]
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                removal_mask.sum(),
                (np.diff(removal_mask, prepend=0) > 0).sum(),
                retained_digest,
            )
        )
    assert (
        sorted(map(tuple, queries.repeat_removal(spark, data_dir).collect()))
        == expected
    )

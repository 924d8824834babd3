"""Build a size-limited sample of labelled texts for training the classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.llm.columns import in_hash_sample, text_or_empty
from playstrata.operators.joins import lookup


class TrainingExamples(NamedTuple):
    """Texts and their binary (0 or 1) labels, in a deterministic order."""

    texts: pa.Array
    labels: np.ndarray


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> TrainingExamples:
    """Sample up to ``max_rows`` full texts by doc_id hash, totalling at most ``max_bytes``.

    Null ids and labels other than 0 or 1 are ignored. Rows are deduplicated by id, keeping the
    maximum label and the lexicographically smallest text. Texts that exceed the remaining byte
    budget are skipped, never truncated.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    labelled_sizes = lookup(sizes, valid_labels, "doc_id").persist()
    try:
        fraction = 2 * max_rows / max(labelled_sizes.count(), 1)
        ranked = labelled_sizes.filter(in_hash_sample("doc_id", fraction)).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        candidates = ranked.limit(max_rows).toArrow()
    finally:
        labelled_sizes.unpersist()
    selected = candidates.filter(
        _size_budget_mask(candidates["size"].to_pylist(), max_bytes)
    )
    sample = (
        texts.join(F.broadcast(docs.sparkSession.createDataFrame(selected)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return TrainingExamples(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float64)
    )


def _size_budget_mask(sizes: list[int], remaining_bytes: int) -> pa.Array:
    mask = []
    for size in sizes:
        mask.append(size <= remaining_bytes)
        remaining_bytes -= size if mask[-1] else 0
    return pa.array(mask, pa.bool_())

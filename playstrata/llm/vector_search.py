"""Exact maximum inner product search over a forest of M-trees.

Vectors are hash-partitioned into trees by id, so duplicate vectors cannot cause skew. Tree pages
are rows of a materialized table. Each task searches one tree for one block of queries, and the
per-tree top results are merged, so task memory does not grow with the table sizes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playstrata.llm.arrays import expand_group_indices, counts_to_offsets
from playstrata.llm.metric_tree import Page, BestFirstSearch, build_tree
from playstrata.operators.rows import top_n_per_group
from playstrata.sources.scratch import materialize


class VectorIndex(NamedTuple):
    """An index's materialized ``pages``, number of ``trees`` and vector ``component`` type."""

    pages: DataFrame
    trees: int
    component: str

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring vectors for each row of ``queries`` (vec_id, embedding).

        The output has query_id, rank (1-based), vec_id and score (the inner product). Ties go to
        the smaller vec_id. Integer scores are exact and saturate at the bigint limits. Queries are
        cleaned as in :func:`build_index`. The result is empty if there are no queries or vectors.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if (_component_type(queries), self.component) == ("double", "bigint"):
            raise ValueError(
                "An index of whole numbers takes only queries of whole numbers"
            )
        cleaned = _clean_vectors(queries, self.component)
        num_blocks = cleaned.count() // block_queries + 1
        replicated_queries = cleaned.select(
            "*",
            _hash_bucket(num_blocks, "block"),
            _explode_bucket_ids(self.trees, "tree"),
        )
        replicated_pages = self.pages.select(
            "*", _explode_bucket_ids(num_blocks, "block")
        )

        def search_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_tree(pages, query_block, k, skip_own_id)

        candidates = (
            replicated_pages.groupBy("tree", "block")
            .cogroup(replicated_queries.groupBy("tree", "block"))
            .applyInArrow(
                search_tree, f"query_id bigint, vec_id bigint, score {self.component}"
            )
        )
        top_k = top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame, tree_size: int = 16_384, page_size: int = 128
) -> VectorIndex:
    """Index ``vectors`` (vec_id, embedding) in trees of about ``tree_size`` vectors each.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector in sort order. Shorter vectors, including empty
    ones, are treated as zero-padded. Other columns are ignored.
    """
    component = _component_type(vectors)
    cleaned = _clean_vectors(vectors, component)
    num_trees = cleaned.count() // tree_size + 1
    schema = (
        "tree int, sphere double, number int, is_leaf boolean, targets array<bigint>, "
        f"points array<{component}>, parent_distances array<double>, radii array<double>"
    )
    grouped = cleaned.select("*", _hash_bucket(num_trees, "tree")).groupBy("tree")
    pages = grouped.applyInArrow(lambda rows: _build_pages(rows, page_size), schema)
    return VectorIndex(materialize(pages), num_trees, component)


def _component_type(vectors: DataFrame) -> str:
    element_type = vectors.select("embedding").schema[0].dataType.elementType
    return "bigint" if isinstance(element_type, IntegralType) else "double"


def _clean_vectors(vectors: DataFrame, component: str) -> DataFrame:
    return (
        vectors.filter(F.col("vec_id").isNotNull() & all_finite("embedding"))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").cast(f"array<{component}>").alias("embedding"))
    )


def all_finite(vector: Column | str) -> Column:
    """Return true if every component is finite, otherwise false or null."""
    return F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))


def _hash_bucket(num_buckets: int, name: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias(name)


def _explode_bucket_ids(num_buckets: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(name)


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix.

    Components beyond ``width`` are truncated, as they would only be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[expand_group_indices(lengths)] = values
    return matrix[:, :width]


def _build_pages(rows: pa.Table, page_size: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    pages, sphere = build_tree(
        rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]), page_size
    )
    columns = {
        "tree": pa.repeat(rows["tree"][0], len(pages)),
        "sphere": np.full(len(pages), sphere),
        "number": np.arange(len(pages), dtype=np.int32),
        "is_leaf": [page.is_leaf for page in pages],
    }
    for name in Page._fields[1:]:
        arrays = [getattr(page, name).ravel() for page in pages]
        offsets = counts_to_offsets([len(array) for array in arrays])
        columns[name] = pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
    return pa.table(columns)


def _search_tree(
    page_rows: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    score_type = query_block["embedding"].type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not page_rows.num_rows or not query_block.num_rows:
        return schema.empty_table()
    page_rows = page_rows.sort_by("number")
    width = len(page_rows["points"][-1])
    fields = zip(*(page_rows[name].to_numpy() for name in Page._fields))
    pages = [
        Page(is_leaf, targets, points.reshape(len(targets), width), *distances)
        for is_leaf, targets, points, *distances in fields
    ]
    ids = query_block["vec_id"].to_numpy()
    queries = _to_matrix(query_block["embedding"], width)
    search = BestFirstSearch(pages, page_rows["sphere"][0].as_py(), ids, queries, k)
    return pa.table(list(search.run(skip_own_id)), schema=schema)

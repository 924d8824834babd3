"""Near-duplicate document clustering with LSH over banded DartMinHash signatures.

Documents that share a signature band are candidates. Two candidates are linked if the exact
weighted Jaccard similarity of their shingles meets the threshold, and each connected component is
a cluster. A bucket's pairs are never materialized, and each tile of work has at most two blocks:

1. Exact duplicates are reduced to one representative.
2. Each candidate is compared within one block around its anchor, the document with the smallest id
   in any of its buckets. This clusters even a huge group of near duplicates in linear time.
3. Buckets that still span multiple clusters are compared one pair of blocks at a time. Members of
   a bucket's largest cluster are not compared with each other again.

Each task emits only its cluster merges, at most one row per document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.llm.arrays import concat_bytes, iter_chunks, split_bytes
from playstrata.llm.columns import content_hash, map_texts, text_or_empty
from playstrata.llm.dart_minhash import build_shingle_sets, compute_signatures
from playstrata.operators.graphs import connected_components
from playstrata.operators.joins import lookup
from playstrata.operators.rows import (
    explode_range,
    filter_not_null,
    deduplicate_by_key,
    union_by_name,
)
from playstrata.sources.scratch import (
    materialize,
    materialize_steps,
    materialize_with_aggregate,
)

# When sizing blocks, a text counts as one extra document per this many bytes.
_BYTES_PER_DOCUMENT = 64 * 1024

# Skip verifying pairs whose signature agreement is this many standard deviations below threshold.
_DEVIATIONS = 4.5

_BAND_BITS = 8
_TILE_KEYS = ("bucket", "band", "low_block", "high_block")
_MEMBER_COLUMNS = (*_TILE_KEYS, "block", "doc_id", "class_id", "signature")


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s**band_rows)**bands``, by
    default 6 in 100,000 at the threshold. ``block_documents`` and ``crowded_blocks`` affect only
    the execution plan.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_documents: int = 256
    crowded_blocks: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.bands <= 2**_BAND_BITS:
            raise ValueError(
                "threshold must lie in (0, 1], and bands between 1 and 256"
            )

    def signature(self, text: Column | str) -> Column:
        """Return the text's MinHash signature, truncated to one byte per hash."""
        num_hashes = self.bands * self.band_rows

        def hash_batch(texts: pa.Array) -> pa.Array:
            hashes = compute_signatures(
                build_shingle_sets(texts, self.shingle_words), num_hashes
            )
            return split_bytes(
                hashes.astype(np.uint8).tobytes(),
                num_hashes * np.arange(len(texts) + 1),
            )

        return map_texts(text, hash_batch, "binary")

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Filter a tile by signature to the rows whose texts need an exact comparison."""
        pair_mask = self._plausible(tile)
        return tile.filter(pair_mask.any(axis=0) | pair_mask.any(axis=1))

    def merges(self, tile: pa.Table) -> pa.Table:
        """Return edges ``(a, b)`` that connect the clusters of all similar texts in a tile."""
        pair_mask = self._plausible(tile)
        cluster_ids = tile["class_id"].to_numpy()
        merged_ids = cluster_ids.copy()
        if pair_mask.any():
            shingle_sets = build_shingle_sets(
                tile["text"].combine_chunks(), self.shingle_words
            )
            for row in np.flatnonzero(pair_mask.any(axis=1)):
                others = np.flatnonzero(
                    pair_mask[row] & (merged_ids != merged_ids[row])
                )
                if len(others):
                    matches = others[
                        shingle_sets.similarities(row, others) >= self.threshold - 1e-12
                    ]
                    ids_to_merge = merged_ids[np.append(matches, row)]
                    merged_ids[np.isin(merged_ids, ids_to_merge)] = ids_to_merge.min()
        changed = merged_ids != cluster_ids
        return pa.table({"a": cluster_ids[changed], "b": merged_ids[changed]})

    def _plausible(self, tile: pa.Table) -> np.ndarray:
        """Return a boolean matrix of the pairs to verify in this tile, each marked once.

        A pair must span two clusters, have enough matching hashes, and share no earlier band.
        """
        num_hashes = self.bands * self.band_rows
        cluster_ids = tile["class_id"].to_numpy()
        _, band, low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEYS)
        packed, _ = concat_bytes(tile["signature"].combine_chunks())
        signatures = np.frombuffer(packed, np.uint8).reshape(-1, num_hashes)
        blocks = tile["block"].to_numpy()
        stddev = math.sqrt(num_hashes * self.threshold * (1 - self.threshold))
        high_rows = np.flatnonzero(blocks == high_block)
        pair_mask = np.zeros((len(cluster_ids), len(cluster_ids)), bool)
        for row in np.flatnonzero(blocks == low_block):
            others = high_rows[cluster_ids[high_rows] != cluster_ids[row]]
            if low_block == high_block:
                others = others[others > row]
            equal = (signatures[others] == signatures[row]).reshape(
                -1, self.bands, self.band_rows
            )
            is_close = (
                equal.sum(axis=(1, 2))
                >= num_hashes * self.threshold - _DEVIATIONS * stddev
            )
            pair_mask[row, others[is_close]] = (
                ~equal[is_close, :band].all(axis=2).any(axis=1)
            )
        return pair_mask


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Map each ``doc_id`` in ``docs`` (doc_id, text) to a ``class_id``, its cluster's smallest id.

    Full texts are compared. Null, empty and blank texts form one cluster, and other texts shorter
    than a shingle match only those with the same words. Rows with a null id are dropped. Duplicate
    ids yield one row; if their texts differ, the one with the smallest SHA-256 is used.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = filter_not_null(docs, "doc_id").select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    return materialize_steps(docs.sparkSession, lambda: _cluster_texts(texts, config))


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    If several rows share that id, keep one whose text was compared, breaking ties by the other
    columns cast to a string.
    """
    canonical = cluster_near_duplicates(docs, config).filter(
        F.col("doc_id") == F.col("class_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    order = [content_hash("row.text"), F.col("row").dropFields("text").cast("string")]
    return (
        deduplicate_by_key(rows, ["doc_id"], order)
        .join(canonical, "doc_id", "left_semi")
        .select("row.*")
    )


def _cluster_texts(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    texts = texts.withColumn("content", content_hash("text"))
    load = (1 + F.octet_length("text") / _BYTES_PER_DOCUMENT).cast("int")
    enriched = texts.withColumns({"signature": config.signature("text"), "load": load})
    signatures = materialize(
        deduplicate_by_key(enriched.drop("text"), ["doc_id"], [F.col("content")])
    )
    min_aggs = [F.min(name).alias(name) for name in ("doc_id", "signature", "load")]
    unique_docs = materialize(signatures.groupBy("content").agg(*min_aggs))
    members = materialize(_find_colliding_buckets(unique_docs, config))
    anchors = members.groupBy("doc_id").agg(F.min("least").alias("home"))
    with_text = lookup(
        texts, unique_docs.join(anchors, "doc_id"), ["doc_id", "content"]
    ).drop("content")
    candidates = materialize(
        with_text.distinct().withColumn("class_id", F.col("doc_id"))
    )

    anchor_merges = _find_cluster_merges(
        _build_anchor_tiles(candidates, config), config
    )
    clustered = materialize(
        _apply_cluster_merges(candidates.drop("text", "home"), anchor_merges)
    )
    tiles = _build_bucket_tiles(members.drop("least"), clustered, candidates, config)
    to_verify = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda t: config.suspects(t), tiles.schema
    )
    bucket_merges = _find_cluster_merges(
        lookup(to_verify, candidates.select("doc_id", "text"), "doc_id"), config
    )

    singletons = unique_docs.select("content", F.col("doc_id").alias("class_id"))
    clusters = _apply_cluster_merges(
        _apply_cluster_merges(singletons, anchor_merges), bucket_merges
    )
    return lookup(signatures.select("doc_id", "content"), clusters, "content").drop(
        "content"
    )


def _find_colliding_buckets(
    signatures: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return each ``doc_id`` in a ``bucket`` of two or more, and its minimum id as ``least``."""

    def hash_band(band: int) -> Column:
        band_bytes = F.substring(
            "signature", band * config.band_rows + 1, config.band_rows
        )
        return F.shiftleft(F.xxhash64(band_bytes), _BAND_BITS).bitwiseOR(band)

    buckets = F.explode(F.array(*map(hash_band, range(config.bands))))
    members = signatures.select(buckets.alias("bucket"), "doc_id")
    min_id = F.when(F.count("*") > 1, F.min("doc_id")).alias("least")
    return lookup(
        members,
        filter_not_null(members.groupBy("bucket").agg(min_id), "least"),
        "bucket",
    )


def _block_count(load: Column, config: NearDuplicateConfig) -> Column:
    return F.ceil(load / config.block_documents)


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _build_anchor_tiles(
    candidates: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Split documents sharing an anchor (``home``) into blocks and replicate the anchor to each."""
    non_anchors = candidates.filter(F.col("home") != F.col("doc_id"))
    block_counts = non_anchors.groupBy("home").agg(
        _block_count(F.sum("load"), config).alias("blocks")
    )
    assigned = lookup(non_anchors, block_counts, "home").withColumn(
        "block", _block_id("blocks")
    )
    blocks = explode_range(block_counts, F.lit(0), F.col("blocks") - 1, "block")
    anchors = lookup(
        blocks.withColumn("doc_id", F.col("home")), candidates.drop("home"), "doc_id"
    )
    tile_cols = dict(
        zip(
            _TILE_KEYS,
            (F.col("home"), F.lit(0), F.col("block"), F.col("block")),
            strict=True,
        )
    )
    return (
        union_by_name([assigned, anchors])
        .withColumns(tile_cols)
        .select(*_MEMBER_COLUMNS, "text")
    )


def _build_bucket_tiles(
    members: DataFrame,
    clustered: DataFrame,
    candidates: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Build block pairs that cover all cross-cluster document pairs in each bucket."""
    labelled = lookup(members, clustered.drop("signature"), "doc_id")
    unresolved, max_blocks = materialize_with_aggregate(
        _assign_blocks(labelled, config), F.max("minor_blocks")
    )
    if (max_blocks or 0) > config.crowded_blocks:
        is_skewed = F.col("minor_blocks") > config.crowded_blocks
        skewed = unresolved.filter(is_skewed)
        overlapping = lookup(
            skewed,
            _filter_by_shingle_overlap(skewed, candidates, config),
            "doc_id",
            "left_semi",
        )
        remaining = union_by_name([unresolved.filter(~is_skewed), overlapping]).select(
            labelled.columns
        )
        unresolved = _assign_blocks(materialize(remaining), config)
    is_minor = F.col("block") < F.col("minor_blocks")
    num_partners = F.col("minor_blocks") + F.when(
        is_minor, F.col("major_blocks")
    ).otherwise(0)
    paired = explode_range(
        unresolved, F.lit(0), num_partners - 1, "partner"
    ).withColumns(
        {
            "band": F.col("bucket").bitwiseAND(2**_BAND_BITS - 1),
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    return lookup(paired, clustered.select("doc_id", "signature"), "doc_id").select(
        *_MEMBER_COLUMNS
    )


def _assign_blocks(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Assign a ``block`` to the members of buckets that span multiple clusters.

    If a bucket is too large for one block, its largest cluster goes in the last ``major_blocks``
    blocks and all other clusters go in the first ``minor_blocks``.
    """
    cluster_loads = members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = cluster_loads.groupBy("bucket").agg(
        F.sum("load").alias("total"), F.max(F.struct("load", "class_id")).alias("major")
    )
    major_load = F.when(
        F.col("total") > config.block_documents, F.col("major.load")
    ).otherwise(0)
    block_plans = bucket_stats.filter(F.col("total") > F.col("major.load")).select(
        "bucket",
        F.when(major_load > 0, F.col("major.class_id")).alias("major_class"),
        _block_count(F.col("total") - major_load, config).alias("minor_blocks"),
        _block_count(major_load, config).alias("major_blocks"),
    )
    major_block = F.col("minor_blocks") + _block_id("major_blocks")
    block = F.when(F.col("class_id") == F.col("major_class"), major_block)
    return lookup(members, block_plans, "bucket").withColumn(
        "block", block.otherwise(_block_id("minor_blocks"))
    )


def _filter_by_shingle_overlap(
    skewed: DataFrame, candidates: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return each ``doc_id`` in the skewed buckets that could still match another cluster in them.

    Boilerplate fills buckets with unrelated documents. If the fraction of a document's shingle
    weight shared with other clusters is below the threshold, it cannot match and is safe to prune.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_chunks(batch["text"]):
                shingle_sets = build_shingle_sets(texts, config.shingle_words)
                row_idx = np.arange(offset, offset + len(texts)).repeat(
                    np.diff(shingle_sets.offsets)
                )
                rows = batch.select(["doc_id", "class_id"]).take(row_idx)
                rows = rows.append_column(
                    "shingle", pa.array(shingle_sets.elements.view(np.int64))
                )
                yield rows.append_column("weight", pa.array(shingle_sets.weights))
                offset += len(texts)

    clusters = skewed.select("doc_id", "class_id").distinct()
    texts = candidates.select("doc_id", "text").join(clusters, "doc_id")
    schema = "doc_id bigint, class_id bigint, shingle bigint, weight double"
    postings = materialize(texts.mapInArrow(explode_shingles, schema))
    is_shared = F.min("class_id") < F.max("class_id")
    shingle_flags = postings.groupBy("shingle").agg(is_shared.alias("shared"))
    overlap = F.sum(F.when(F.col("shared"), F.col("weight"))) / F.sum("weight")
    overlaps = (
        lookup(postings, shingle_flags, "shingle")
        .groupBy("doc_id")
        .agg(overlap.alias("share"))
    )
    return overlaps.filter(F.col("share") >= config.threshold - 1e-9).select("doc_id")


def _find_cluster_merges(tiles: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Map ``class_id`` to ``merged_into`` using the connected components of the tiles' edges."""
    edges = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda t: config.merges(t), "a bigint, b bigint"
    )
    return connected_components(edges).toDF("class_id", "merged_into")


def _apply_cluster_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup(df, merges, "class_id", "left")
    return joined.withColumn("class_id", F.coalesce("merged_into", "class_id")).drop(
        "merged_into"
    )

"""Jobs that take ``(spark, data_dir)`` and run the corpus operators with production settings.

Large outputs such as token ids and texts are returned as digests so runs are easy to compare.
Call the operators directly for the full output.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.llm.bpe import BpeTokenizer
from playstrata.llm.columns import text_or_empty
from playstrata.llm.near_duplicates import cluster_near_duplicates
from playstrata.llm.packing import pack_documents
from playstrata.llm.quality import QualityModel, fit_quality_model
from playstrata.llm.repeats import non_repeated_bytes, mark_repeats
from playstrata.llm.secret_scan import DETECTORS, RANDOM_SECRET_KIND, SecretScanner
from playstrata.llm.tables import read_documents, read_table
from playstrata.llm.toxicity import ToxicityModel, fit_toxicity_model
from playstrata.llm.url_filter import (
    ALLOW,
    BLOCK,
    HostRule,
    apply_host_rules,
    classify_urls,
    mine_token_rules,
)
from playstrata.llm.vector_search import all_finite, build_index
from playstrata.llm.vocabularies import (
    BYTE_BPE_FILE,
    BYTE_BPE_RANKS_FILE,
    resolve_tokenizer_path,
)

# Classifier scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3

HOST_RULES = (
    HostRule(ALLOW, "com"),
    HostRule(BLOCK, "example.com", "/en/"),
    HostRule(ALLOW, "www.example.com", "/en/"),
    HostRule(BLOCK, "net", "/es/"),
    HostRule(BLOCK, "net", "/fr/"),
)

# DuckDB reference queries that give the exact results the tests compare the jobs against.
TOP_INNER_PRODUCTS_SQL = (files(__package__) / "sql/top_inner_products.sql").read_text()
LISTED_URL_VERDICTS_SQL = (
    files(__package__) / "sql/listed_url_verdicts.sql"
).read_text()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    return _fit_and_predict(
        spark, data_dir, fit_quality_model, held_out=_fold_id(5) == 0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    return _fit_and_predict(
        spark, data_dir, fit_toxicity_model, held_out=_fold_id(4) == 2
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page. URLs matching a host rule are the training labels for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    token_rules = mine_token_rules(apply_host_rules(pages, HOST_RULES))
    return classify_urls(pages, HOST_RULES, token_rules).drop("url")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 20th vector's top 20 matches among the others, quantised in steps of 1/64."""
    quantised = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * 64)
    )
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(all_finite("embedding"))
        .select("vec_id", quantised.alias("embedding"))
    )
    return build_index(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(BYTE_BPE_FILE))
    encoded = read_documents(spark, data_dir).withColumn(
        "trip", tokenizer.round_trip("text")
    )
    # Serializing to JSON joins the ids with commas without casting each one to a string.
    ids_csv = F.btrim(F.to_json("trip.ids"), F.lit("[]"))
    return encoded.select(
        "doc_id",
        _count("trip.ids").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets; return counts, a digest of fixed-pattern spans, and all spans."""

    def filter_by_kind(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("found", lambda span: predicate(span["kind"]))

    def count_spans(kind: str) -> Column:
        return _count(filter_by_kind(lambda span_kind: span_kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    scanner = SecretScanner(spark, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    matches = scanner.find("text", whole_matches=True)
    scanned = read_documents(spark, data_dir).select("doc_id", matches.alias("found"))
    return scanned.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        F.sha2(
            format_spans(filter_by_kind(lambda kind: kind != RANDOM_SECRET_KIND)), 256
        ).alias("base_sha256"),
        format_spans("found").alias("spans"),
        count_spans(RANDOM_SECRET_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's position."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_BPE_FILE)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, identified by its smallest doc_id."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the rest."""
    marked = mark_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    removed_bytes = F.aggregate(
        "repeats",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return marked.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        _count("repeats").alias("n_spans"),
        F.sha2(non_repeated_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _count(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    fit_model: Callable[[DataFrame, DataFrame], QualityModel | ToxicityModel],
    held_out: Column,
) -> DataFrame:
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_model(read_table(spark, data_dir, "documents"), train_labels)
    scored = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )

"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import random
import string
from hashlib import sha256

import pytest

from playstrata.llm.queries import secret_spans
from playstrata.llm.secret_scan import SecretScanner
from playstrata.llm.vocabularies import BYTE_BPE_RANKS_FILE, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, values_by_id

FAKE_SECRET_KEY = "q7Zp2XvK9mWc4RtY8bLn3HsJ6dFg"
UUID = "9f1c2b7e-4d3a-4b8f-a6e1-0c5d7f2e9a3b"


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    return SecretScanner(spark, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture
def scan(spark, scanner):
    def find_spans(texts) -> list[list[tuple]]:
        spans_df = documents(spark, texts).withColumn("found", scanner.find("text"))
        return [list(map(tuple, spans)) for spans in values_by_id(spans_df, "found")]

    return find_spans


def test_fixed_pattern_boundary_cases(scan):
    expected = {
        "PassWord : 'correct.horse'": [("assign", 12, 25)],
        "api_key=elevenchars": [],
        '🙂 "apikey":"twelve.chars"': [("assign", 12, 24)],
        "token=token: twelve.chars": [],
        "to\u212aen=twelve.chars": [],
        "AKIAEXAMPLEEXAMPL": [],
        "AKIAEXAMPLEEXAMPLE": [("access", 0, 18)],
        "0123456789abcde": [],
        "x0123456789abcdef": [("hex", 1, 17)],
        "secret=0123456789abcdef": [("assign", 7, 23), ("hex", 7, 23)],
    }
    assert scan(expected) == list(expected.values())


def test_detects_random_strings_without_pattern_match(scan):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(300)]
    detected_spans = scan(f"see {key} here" for key in keys)
    num_detected = sum(
        spans == [("random", 4, 4 + len(key))]
        for key, spans in zip(keys, detected_spans)
    )
    assert num_detected >= 0.98 * len(keys)


def test_random_string_matching_pattern_is_reported_once(scan):
    assert scan([f"token = {FAKE_SECRET_KEY}", f"token={FAKE_SECRET_KEY}"]) == [
        [("assign", 8, 36)],
        [("assign", 6, 34)],
    ]


def test_ignores_digests_identifiers_and_words(scan):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709",
        f"sha256-{FAKE_SECRET_KEY}=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "x86_64/v2/zq_1/kx/9/wv_3",
        "AbstractSingletonProxyFactoryBean",
        "internationalizations",
        "2024-01-01T10-00-00-000000",
        generate_text(1, 2000),
    ]
    assert scan(non_secrets) == [[]] * len(non_secrets)


def test_ignores_identifiers_inside_paths_and_names(scan):
    non_secrets = [
        f"https://shop.example/orders/{UUID}",
        f"req-{UUID}",
        "blob/DA39A3EE5E6B4B0D3255BFEF95601890AFD80709/README",
        "evt_01ARZ3NDEKTSV4RRFFQ69G5FAV",
    ]
    assert scan(non_secrets) == [[]] * len(non_secrets)


def test_detects_key_inside_path_or_after_identifier(scan):
    path = "services/notifications/production/database/credentials/"
    assert scan([f"{path}{FAKE_SECRET_KEY}/settings", f"{UUID}/{FAKE_SECRET_KEY}"]) == [
        [("random", len(path), len(path) + len(FAKE_SECRET_KEY))],
        [("random", len(UUID), len(UUID) + 1 + len(FAKE_SECRET_KEY))],
    ]


def test_scans_edge_case_long_and_duplicate_texts(scan):
    long_text = f"{generate_text(1, 100_000)} {FAKE_SECRET_KEY}"
    expected_spans = [("random", len(long_text) - len(FAKE_SECRET_KEY), len(long_text))]
    assert (
        scan([*EDGE_CASE_TEXTS, long_text, long_text])
        == [[]] * len(EDGE_CASE_TEXTS) + [expected_spans] * 2
    )
    assert scan([]) == []


def test_redact_masks_overlapping_spans_once(spark, scanner):
    texts = [
        None,
        "",
        "clean",
        f"é secret=0123456789abcdef and {FAKE_SECRET_KEY}",
        FAKE_SECRET_KEY,
    ]
    redacted_df = documents(spark, texts).withColumn(
        "text", scanner.redact("text", "#")
    )
    assert values_by_id(redacted_df, "text") == [
        None,
        "",
        "clean",
        "é secret=# and #",
        "#",
    ]


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        '🙂 "ApiKey" : "twelve.chars"': "assign:3:26",
        "secret=0123456789abcdef": "assign:0:23,hex:7:23",
        "0123456789abcdeapi_key=twelve.chars": "hex:0:16,assign:15:35",
        "password=elevenchars": "",
        None: "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, sha256(spans.encode()).hexdigest()) for spans in expected.values()
    ]

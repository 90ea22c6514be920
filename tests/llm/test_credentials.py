"""Test that strong credential patterns are always reported, and weak ones only near a complementary match."""

import hashlib
import random
import re

import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    make_edge_case_documents,
    read_sample_rows,
)
from weekledger.llm.credentials import find_credentials, mask_credentials
from weekledger.llm.queries import credential_findings

# All keys, passwords, users and hosts in this file are fake test data.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP" * 3
FAKE_SECRET_KEY = "MadeUp1/" * 5
LINKING_CASES = {
    "user: alice": [],
    "password=hunter2": [],
    "see https://example.invalid, user=alice": [],
    FAKE_SECRET_KEY: [],
    "user: alice\npassword=hunter2": ["login", "password"],
    "user: alice\n \npassword=hunter2": [],
    "[test]\ndb_user=alice\n[live]\npassword=hunter2\nhost=db.invalid": [
        "password",
        "endpoint",
    ],
    f"user=alice{' ' * 256}password=hunter2": ["login", "password"],
    f"user=alice{' ' * 257}password=hunter2": [],
    f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY} at https://store.invalid:9000/bucket": [
        "access",
        "key",
        "endpoint",
    ],
    f"{FAKE_ACCESS_KEY_ID} at https://store.invalid": ["access"],
    "10.0.0.1:5432 token: 'made-up-token-1'": ["endpoint", "assign"],
    f"password=hunter2 {FAKE_SECRET_KEY}": [],
}
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def find_strong_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(STRONG_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def random_credential_text(seed: int, num_fragments: int) -> str:
    fragments = [
        "Token",
        "API_KEY",
        "toKen",
        "=",
        " : ",
        '"',
        "0123abcd",
        "AKIA",
        "MADEUP7",
        "\U0001f600",
        "\n\n",
        "x",
    ]
    return "".join(
        random.Random(seed).choices([*fragments, "secret=", "user="], k=num_fragments)
    )


def test_strong_findings_match_reference_regexes(spark, small_tables):
    docs = (
        make_edge_case_documents()
        + [(-seed, random_credential_text(seed, 60)) for seed in range(1, 200)]
        + [(9007, random_credential_text(0, 40_000))] * 2
    )
    docs += [
        (None, random_credential_text(1, 60)),
        *read_sample_rows(small_tables, "documents", "doc_id", "text"),
    ]
    findings = credential_findings(
        spark, {"documents": make_dataframe(spark, docs)}
    ).collect()
    expected = []
    for doc_id, text in docs:
        spans_csv = ",".join(find_strong_spans(text))
        expected.append(
            (
                doc_id,
                *map(spans_csv.count, STRONG_PATTERNS),
                hashlib.sha256(spans_csv.encode()).hexdigest(),
                spans_csv,
            )
        )
    strong_findings = [
        (
            *row[:5],
            ",".join(
                span
                for span in row.spans.split(",")
                if span.startswith((*STRONG_PATTERNS,))
            ),
        )
        for row in findings
    ]
    assert_same_rows(strong_findings, expected)


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    findings = (
        find_credentials(make_dataframe(spark, enumerate(LINKING_CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: [span.kind for span in row.spans]
        for text, row in zip(LINKING_CASES, findings, strict=True)
    } == LINKING_CASES


def test_masks_only_detected_credentials(spark):
    masked_by_text = {
        f'é\U0001f600 token = "{"0a" * 20}" end': 'é\U0001f600 #" end',
        f"{FAKE_ACCESS_KEY_ID}, {FAKE_SECRET_KEY}": "#, #",
        "user=alice\n\npassword=hunter2": "user=alice\n\npassword=hunter2",
    }
    docs = make_edge_case_documents() + [
        (doc_id, text) for doc_id in (1, 1, None) for text in masked_by_text
    ]
    expected = [
        (doc_id, masked_by_text.get(text, text), *["extra"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in docs
    ]
    assert_same_rows(
        mask_credentials(make_dataframe(spark, docs), mask="#").collect(), expected
    )


def test_masks_all_secrets_in_long_text(spark):
    line = f"é {FAKE_ACCESS_KEY_ID} and some harmless words\n"
    (row,) = (
        mask_credentials(make_dataframe(spark, [(1, line * 50_000)]), mask="#")
        .select("text")
        .collect()
    )
    assert row.text.splitlines() == ["é # and some harmless words"] * 50_000


def test_invalid_utf8_does_not_shift_mask_offsets(spark):
    # The text intentionally contains invalid UTF-8.
    docs = make_dataframe(
        spark,
        [(1, b"\xff \xe2 " + FAKE_ACCESS_KEY_ID.encode() + b" end")],
        "doc_id long, text binary",
    )
    masked_df = mask_credentials(
        docs.selectExpr("doc_id", "string(text) AS text"), mask="#"
    )
    assert masked_df.collect() == [(1, "\ufffd \ufffd # end")]


@pytest.mark.parametrize("operator", [find_credentials, mask_credentials])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_dataframe(spark, [])).collect() == []

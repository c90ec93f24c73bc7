"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import json
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerpulse.llm.queries import secret_spans
from brokerpulse.llm.secret_scan import (
    SECRET_RULES,
    find_secrets,
    redact_secrets,
    search_secrets,
)
from brokerpulse.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    TrigramIndex,
    find_candidate_ids,
    build_posting_lists,
    build_trigram_query,
)
from brokerpulse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_text_rows,
    add_colliding_columns,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted

HEX = "0123456789abcdef" * 2
EDGE_CASE_TEXTS = (
    "😀é PassWord = 'abcdefgh' and passwd:short",
    "token=secret: abcdefgh",
    f'"api_key": "{HEX}" APIKEY={HEX}0',
    f"AKIA{'X' * 11} AKIA{'X' * 12} AKIAAKIA{'9' * 8}",
    f"{HEX[1:]} x{HEX}g{HEX.upper()}",
    "toKen=abcdefgh ſecret=abcdefgh",
    "tok",
    "en=abcdefgh",
    f"{'filler ' * 200_000}secret={'z' * 8}",
)
SECRET_FORMATS = {
    "private_key": f"-----BEGIN PRIVATE KEY-----\n{'Z' * 64}\nZZ==\n-----END PRIVATE KEY-----",
    "github": f"ghp_{'z' * 36}",
    "slack": f"xoxb-{'0' * 12}",
    "google": f"AIza{'z' * 35}",
    "stripe": f"sk_live_{'z' * 24}",
    "jwt": f"eyJ{'z' * 9}.eyJ{'z' * 9}.{'z' * 20}",
    "bearer": f"Authorization: Bearer {'z' * 20}",
    "url_password": "://someone:made-up@",
}

atoms = st.sampled_from(r"a b ab Ba aéb [ab] [a-c] [^a] . \b (?=a)".split())
patterns = st.recursive(
    atoms,
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, children, children),
        st.builds(
            "({}){}".format, children, st.sampled_from(["?", "+", "*", "{2}", "{1,3}"])
        ),
        st.builds("(?i:{})".format, children),
    ),
    max_leaves=6,
)


def build_trigram_index(texts):
    return TrigramIndex(pa.array(texts, pa.large_string()))


def reference_scan(text):
    keywords = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match for match in re.finditer(assign_pattern, text) if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    spans_text = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(spans_text.encode()).hexdigest(),
        spans_text,
    )


@settings(max_examples=400)
@given(patterns, st.lists(st.text("abABé ", max_size=9), min_size=10, max_size=30))
def test_trigram_index_has_no_false_negatives(pattern, texts):
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(
        build_trigram_index(texts).candidates(build_trigram_query(pattern))
    )


def test_trigram_query_follows_regex_structure():
    alternation = AnyOf(frozenset({b"one", b"two"}))
    assert build_trigram_query("ABC.*(one|two)") == AllOf(
        frozenset({b"abc", alternation})
    )
    unindexed = [
        rule.kind
        for rule in SECRET_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]


def test_trigram_index_is_selective(small):
    index = build_trigram_index([text for _, text in read_text_rows(small)])
    assert 0 < len(index.candidates(build_trigram_query(SECRET_RULES[0].pattern))) < 50
    assert len(build_trigram_index(["xab", "cx"]).candidates(b"abc")) == 0


def test_secret_spans_match_full_scan(spark, small, tmp_path):
    rows = [
        *read_text_rows(small),
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS, start=3000),
    ]
    expected = [(doc_id, *reference_scan(text or "")) for doc_id, text in rows]
    assert collect_sorted(
        secret_spans(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(expected)


def test_stored_index_search_matches_direct_scan(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*EDGE_CASE_TEXTS, *SECRET_FORMATS.values()]),
        (None, EDGE_CASE_TEXTS[0]),
    ]
    docs_df = add_colliding_columns(documents(spark, rows))
    postings_df = materialize(build_posting_lists(docs_df), "postings")
    assert collect_sorted(
        find_candidate_ids(postings_df, build_trigram_query("akia|ghp_"))
    ) == [(3,), (10,)]
    for rules in (SECRET_RULES, [rule for rule in SECRET_RULES if rule.kind != "hex"]):
        actual = collect_sorted(
            search_secrets(docs_df, postings_df, rules), "doc_id", "secrets"
        )
        expected_df = find_secrets(docs_df, rules).filter("size(secrets) > 0")
        assert actual == collect_sorted(expected_df, "doc_id", "secrets")


def test_detects_full_span_of_known_secret_formats(spark):
    texts = [f"see {secret} here" for secret in SECRET_FORMATS.values()]
    rows = find_secrets(
        add_colliding_columns(documents(spark, enumerate(texts)))
    ).collect()
    spans = [
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.secrets
    ]
    assert sorted(spans) == sorted(SECRET_FORMATS.items())


def test_redaction_masks_only_secrets(spark):
    texts = [
        None,
        "",
        "plain é",
        f'é token = "{HEX}" and {HEX}.',
        *SECRET_FORMATS.values(),
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(
        add_colliding_columns(documents(spark, enumerate(texts)))
    )
    assert collect_sorted(redacted_df, "doc_id", "text", "n_secrets")[:4] == [
        (0, None, 0),
        (1, "", 0),
        (2, "plain é", 0),
        (3, 'é token = "[REDACTED]" and [REDACTED].', 3),
    ]
    assert find_secrets(redacted_df).filter("size(secrets) > 0").collect() == []


def test_fully_redacts_wrapped_and_truncated_private_keys(spark):
    body = [f"{'Q' * 9}/{'Q' * 54}", f"+Q{'Q' * 61}+", "QQ=="]
    pem_headers = ["Proc-Type: 4,ENCRYPTED", f"DEK-Info: AES-128-CBC,{'Q' * 32}", ""]
    formatters = (
        *("\n".join, " ".join, "\r\n> ".join, "<br/>".join, '\\n" +\n  "'.join),
        lambda lines: json.dumps("\n".join(lines)).replace("/", "\\/"),
        lambda lines: json.dumps(json.dumps("\n".join(lines))),
    )
    keys = [
        formatter(
            [f"-----BEGIN {label}-----", *headers, *body, f"-----END {label}-----"][
                :stop
            ]
        )
        for label, headers in [
            ("RSA PRIVATE KEY", pem_headers),
            ("PGP PRIVATE KEY BLOCK", []),
        ]
        for formatter in formatters
        for stop in (None, -1, -2)
    ]
    texts = [f"Before. {key}\nThe prose goes on. {key}" for key in keys]
    for (text,) in collect_sorted(
        redact_secrets(documents(spark, enumerate(texts))), "text"
    ):
        assert "Q" not in text and "KEY" not in text
        assert text.startswith("Before. ") and "\nThe prose goes on. " in text


@pytest.mark.parametrize(
    "filler", ["-----BEGIN PRIVATE KEY----- a b ", "-", "\\", "Q", " +"]
)
def test_private_key_regex_runs_in_linear_time(filler):
    (pattern,) = [rule.pattern for rule in SECRET_RULES if rule.kind == "private_key"]
    start_time = time.process_time()
    assert re.findall(
        pattern, f"-----BEGIN PRIVATE KEY-----{filler * 100_000}", re.ASCII
    )
    assert time.process_time() - start_time < 5


def test_search_relies_on_stored_index_for_rules_with_trigrams(spark):
    docs_df = documents(spark, [(1, SECRET_FORMATS["github"]), (2, HEX)])
    stale_postings_df = build_posting_lists(
        documents(spark, [(1, "harmless"), (2, "harmless")])
    )
    assert collect_sorted(
        search_secrets(docs_df, stale_postings_df, SECRET_RULES), "doc_id"
    ) == [(2,)]


def test_empty_input_returns_no_secrets(spark, empty):
    assert secret_spans(spark, empty).collect() == []

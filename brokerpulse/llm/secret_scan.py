"""Finding and redacting credentials, with a trigram index to choose the texts worth matching.

A task indexes each block of texts that it reads, intersects the postings for every rule and runs
the rule's expression on those candidates only. Postings and texts so never cross the network, and
more rules cost little. With a stored index, a new rule can be tried without indexing anything
again.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size, struct

from brokerpulse.llm.corpus import with_struct_fields
from brokerpulse.llm.texts import iter_text_blocks
from brokerpulse.llm.trigrams import (
    MATCH_ALL,
    Query,
    TrigramIndex,
    find_candidate_ids,
    build_trigram_query,
)
from brokerpulse.operators.joins import join_null_safe
from brokerpulse.sources.scratch import materialize

_INDEX_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class SecretRule:
    """Leftmost, non-overlapping matches of ``pattern``, in which classes and case are ASCII.

    The secret itself is the match's ``group``. A match is dropped if that is under ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class Span(NamedTuple):
    """A match and the secret in it, in code points from 0, ends excluded."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


# Assignments to a telling name, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# A private key runs from its header to its footer, whatever lies between. The search for the footer
# stops at the next marker, so no stretch of text is passed twice. A key that is cut off has header
# fields and Base64 lines, which may be parted by escaped line ends, quotes or markup.
_KEY_LABEL = r" [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"(?:\\++[nrt]|<br ?/?>|(?!-----)[^A-Za-z0-9+/]|\+(?=\s)){1,80}+"
_KEY_FIELD = r"(?:Proc-Type|DEK-Info): *+[\w,-]++|(?:Version|Comment): [^\r\n\\]*+"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_PRIVATE_KEY = (
    rf"-----BEGIN{_KEY_LABEL}(?:(?:[^-]++|(?!-----(?:BEGIN|END) )-)*+-----END{_KEY_LABEL}"
    rf"|(?:{_KEY_GAP}(?:{_KEY_FIELD}|{_BASE64}{{16,}}+)|{_BASE64}{{16,}}+)++"
    rf"(?:{_KEY_GAP}{_BASE64}++(?![ ,]))?)?"
)
# Credentials in the formats that their issuers or standards publish.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s:/@\[\]]++)@", group=1),
)
SECRET_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add ``secrets``, the ``Span`` of every match in the whole ``text``.

    Spans of different rules may overlap; those with the same start come in the order of ``rules``.
    A null or empty text has none. Every row is answered, repeated rows too, and a column that is
    already named ``secrets`` is replaced. No rows give none.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    positions = Span._fields[1:]

    @arrow_udf(f"array<struct<kind string, {' bigint, '.join(positions)} bigint>>")
    def secrets(texts: pa.Array) -> pa.Array:
        span = pa.struct({"kind": pa.string()} | dict.fromkeys(positions, pa.int64()))
        return pa.array([spans for _, spans in _scan(texts, queries)], pa.list_(span))

    return with_struct_fields(documents, struct(secrets("text").alias("secrets")))


def search_secrets(
    documents: DataFrame, postings: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """The rows of ``find_secrets`` that have any, through the documents' stored ``posting_lists``.

    Only the postings' candidates are searched for all rules. The other texts are read only if a
    rule has no mandatory trigram, and are then searched for those rules alone, without an index.
    Nulls, repeated rows and empty tables are treated as in ``find_secrets``.
    """
    unindexed = [
        rule for rule in rules if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    if len(unindexed) == len(rules):
        return find_secrets(documents, rules).filter(size("secrets") > 0)
    query = build_trigram_query(
        *(rule.pattern for rule in rules if rule not in unindexed)
    )
    # Stored, the candidates have a known size, so that few are joined without moving the texts.
    candidates = materialize(find_candidate_ids(postings, query), "candidates")
    rows = documents.select("doc_id", struct("*").alias("row"))

    def searched(how: str, for_rules: Sequence[SecretRule]) -> DataFrame:
        chosen = join_null_safe(rows, candidates, ["doc_id"], how).select("row.*")
        return find_secrets(chosen, for_rules).filter(size("secrets") > 0)

    found = searched("left_semi", rules)
    return found.union(searched("left_anti", unindexed)) if unindexed else found


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` by ``mask``, and add or replace their count, ``n_secrets``.

    Overlapping secrets share one mask. A text without secrets, a null one too, stays as it is.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}

    @arrow_udf("text string, n_secrets bigint")
    def redact(texts: pa.Array) -> pa.Array:
        found = list(_scan(texts, queries))
        masked = [_mask_spans(text, spans, mask) for text, spans in found]
        counts = pa.array([len(spans) for _, spans in found], pa.int64())
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        fields = [pa.array(masked, pa.string(), mask=missing), counts]
        return pa.StructArray.from_arrays(fields, ["text", "n_secrets"])

    return with_struct_fields(documents, redact("text"))


def _scan(
    texts: pa.Array, queries: Mapping[SecretRule, Query]
) -> Iterator[tuple[str, list[Span]]]:
    """Each text with its spans, ordered by start and then by rule."""
    for block in iter_text_blocks(texts, _INDEX_BLOCK_BYTES):
        index = TrigramIndex(block) if set(queries.values()) - {MATCH_ALL} else None
        found = [(text, []) for text in block.to_pylist()]
        for rule, query in queries.items():
            expression = re.compile(rule.pattern, re.ASCII)
            for position in index.candidates(query) if index else range(len(block)):
                text, spans = found[position]
                spans += [
                    Span(rule.kind, *match.span(), *match.span(rule.group))
                    for match in expression.finditer(text)
                    if len(match[rule.group] or "") >= rule.min_length
                ]
        for text, spans in found:
            yield text, sorted(spans, key=lambda span: span.start)


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    parts, done = [], 0
    for start, end in sorted((span.value_start, span.value_end) for span in spans):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])

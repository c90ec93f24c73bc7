"""An inverted index of byte trigrams, and conversion of regular expressions to Boolean queries.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are
ASCII case-insensitive. A query never excludes a text that its regular expression matches.

The index is partitioned by document: each block of texts has its own posting lists, so the block
size bounds their length. They can be queried where they are built, or stored as a table for later.

Patterns are parsed with ``re._parser``, a private module available since Python 3.11. This is
tested on Python 3.13.
"""

import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, explode

from brokerpulse.llm.texts import iter_document_blocks, utf8_bytes

# A subpattern with more exact strings than this is split, which only makes the query less selective.
_MAX_EXACT_STRINGS = 32
_WINDOW_BYTES = 1 << 20
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    terms: frozenset


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset


Query = bytes | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


class TrigramIndex:
    """Maps each trigram in a block of texts to the sorted positions of the texts that contain it."""

    def __init__(self, block: pa.LargeStringArray):
        data, offsets = utf8_bytes(pc.ascii_lower(block))
        text_indices = np.repeat(
            np.arange(len(block), dtype=np.int32), np.diff(offsets)
        )
        self._entries = np.empty(0, np.int64)
        # Each entry packs a trigram and a text position. A very long text spans several windows.
        for start in range(0, len(data), _WINDOW_BYTES):
            window = slice(start, start + _WINDOW_BYTES + 2)
            chunk = data[window].astype(np.int32)
            positions = text_indices[window]
            trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]).astype(
                np.int64
            )
            new_entries = (trigrams << 32 | positions[2:])[
                positions[:-2] == positions[2:]
            ]
            entries = np.sort(np.concatenate([self._entries, new_entries]))
            self._entries = entries[np.diff(entries, prepend=-1) != 0]
        self._size = len(block)

    def candidates(self, query: Query) -> np.ndarray:
        """Return the positions of the texts that satisfy ``query``."""
        if isinstance(query, bytes):
            code = int.from_bytes(query)
            start, stop = np.searchsorted(self._entries, [code << 32, (code + 1) << 32])
            return self._entries[start:stop] & 0xFFFFFFFF
        postings = sorted(map(self.candidates, query.terms), key=len)
        if isinstance(query, AnyOf):
            return reduce(np.union1d, postings)
        return reduce(np.intersect1d, postings) if postings else np.arange(self._size)

    def postings(self, doc_ids: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the integer-encoded trigrams and a posting list of ``doc_ids`` for each."""
        trigrams = (self._entries >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(trigrams, prepend=-1))
        flat_ids = doc_ids.take(self._entries & 0xFFFFFFFF)
        return trigrams[starts], pa.ListArray.from_arrays(
            np.append(starts, len(flat_ids)), flat_ids
        )


def build_posting_lists(documents: DataFrame) -> DataFrame:
    """Build the index as a table with one ``doc_ids`` list per block of texts and ``trigram``.

    A null text has no trigrams. Null and duplicate ids are listed like any others.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, block in iter_document_blocks(batches):
            yield pa.record_batch(
                [*TrigramIndex(block).postings(doc_ids)], ["trigram", "doc_ids"]
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(index_batches, "trigram int, doc_ids array<bigint>")


def find_candidate_ids(postings: DataFrame, query: Query) -> DataFrame:
    """Return each ``doc_id`` that satisfies ``query``, which must not be ``MATCH_ALL``.

    Only the posting lists of the query's trigrams are read. Texts that share an id count as one.
    """
    query_trigrams = set()

    def build_predicate(term: Query) -> Column:
        if isinstance(term, bytes):
            query_trigrams.add(int.from_bytes(term))
            return bool_or(col("trigram") == int.from_bytes(term))
        combine = operator.or_ if isinstance(term, AnyOf) else operator.and_
        return reduce(combine, map(build_predicate, term.terms))

    predicate = build_predicate(query).alias("satisfied")
    query_postings = postings.filter(col("trigram").isin(query_trigrams))
    entries = query_postings.select("trigram", explode("doc_ids").alias("doc_id"))
    return entries.groupBy("doc_id").agg(predicate).filter("satisfied").select("doc_id")


def build_trigram_query(*patterns: str) -> Query:
    """Build a prefilter for texts matching any pattern; ``MATCH_ALL`` if no trigram is required."""
    return _any_of(
        _sequence_query(syntax.parse(pattern, re.ASCII)) for pattern in patterns
    )


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    required, prefixes = [], {b""}
    for node in nodes:
        strings = _exact_strings(node)
        if extended := _cross_concat(prefixes, strings):
            prefixes = extended
        else:
            required += [_exact_strings_query(prefixes), _node_query(node)]
            prefixes = strings or {b""}
    return _all_of([*required, _exact_strings_query(prefixes)])


def _node_query(node: tuple) -> Query:
    opcode, args = node
    if opcode in _REPEATS:
        min_repeats, _, body = args
        return _sequence_query(body) if min_repeats else MATCH_ALL
    branches = _branches(node)
    return _any_of(map(_sequence_query, branches)) if branches else MATCH_ALL


def _branches(node: tuple) -> list:
    """Return a group's alternatives. Unicode groups are skipped, as they may fold non-ASCII case."""
    opcode, args = node
    if opcode is syntax.BRANCH:
        return args[1]
    if opcode is syntax.SUBPATTERN:
        _, added_flags, _, body = args
        return [] if added_flags & re.UNICODE else [body]
    return [args] if opcode is syntax.ATOMIC_GROUP else []


def _exact_strings(node: tuple) -> set[bytes] | None:
    """Return all strings that ``node`` can match, or None if they are too many or unknown."""
    opcode, args = node
    if opcode in _ZERO_WIDTH:
        return {b""}
    if opcode is syntax.LITERAL:
        return {chr(args).encode(errors="surrogatepass").lower()}
    if opcode is syntax.RANGE and args[1] - args[0] < _MAX_EXACT_STRINGS:
        branches = [[(syntax.LITERAL, code)] for code in range(args[0], args[1] + 1)]
    elif opcode is syntax.IN:
        branches = [[member] for member in args]
    elif opcode in _REPEATS and args[1] <= _MAX_EXACT_STRINGS:
        min_repeats, max_repeats, body = args
        branches = [list(body) * count for count in range(min_repeats, max_repeats + 1)]
    else:
        branches = _branches(node)
    alternatives = [
        reduce(_cross_concat, map(_exact_strings, branch), {b""}) for branch in branches
    ]
    return set().union(*alternatives) if alternatives and all(alternatives) else None


def _cross_concat(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_EXACT_STRINGS:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _exact_strings_query(strings: set[bytes]) -> Query:
    trigram_sets = [{text[i : i + 3] for i in range(len(text) - 2)} for text in strings]
    minimal = [
        trigrams
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    ]
    return _any_of(map(_all_of, minimal))


def _all_of(terms: Iterable[Query]) -> Query:
    required = frozenset(terms) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)

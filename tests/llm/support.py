"""Helpers for building small test corpora. All texts and their languages are synthetic."""

import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from brokerpulse.llm.tokenizing import resolve_tokenizer_path
from tests.support import arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}
SYLLABLES = {
    "en": "th he ing wh sh ly ed ow ight ee".split(),
    "de": "sch ung keit pf tz ö ü ß ei cht".split(),
    "fr": "eau oux é è ç ment oi aux ê ier".split(),
    "es": "ción ñ rr ll ado í ó ez os ja".split(),
}
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "kept",
        "Score",
        "n_words",
        "clean_text",
        "secrets",
        "n_secrets",
        "fingerprint",
        "group",
    ),
    *(
        "key",
        "row",
        "place",
        "label",
        "accepted",
        "n_tokens",
        "posterior",
        "rate",
        "copies",
    ),
    *("content", "length", "rank", "offset", "count", "word", "vector", "ids", "a.b"),
    *(
        "weight",
        "serial",
        "takes_part",
        "digest",
        "address",
        "_slot",
        "term",
        "block",
        "split",
    ),
)


def generate_text(seed: object, n_words: int = 60, lang: str = "en") -> str:
    """Generate deterministic text with twelve words per sentence and three sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    separators = {11: ". ", 23: ". ", 35: ".\n"}
    text = "".join(word + separators.get(i % 36, " ") for i, word in enumerate(words))
    return text.rstrip(". \n") + "."


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE two Three",
    "12 345 !!",
    "a b c\x1cd\x85e \x00 f",
    "İSTANBUL ΟΔΟΣ é 😀😀 漢字 <|endoftext|> it's\r\nit's\r\n",
    "x" * 70_000,
    "echo " * 3000,
    generate_text("long", 30_000),
)
# The edge-case texts, then a duplicate row, an id with two texts, null ids and a negative id.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, start=1000),
    *[(2000, generate_text("twice"))] * 2,
    (2001, generate_text("first")),
    (2001, generate_text("second")),
    (None, generate_text("nameless")),
    (None, None),
    (-7, generate_text("negative")),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def make_document_rows(rows: Iterable[tuple]) -> list[dict]:
    """Convert (doc_id, text[, lang[, source]]) tuples to dicts."""
    return [
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=False))
        for row in rows
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, SCHEMAS["documents"], make_document_rows(rows)).coalesce(2)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name)
        for name in COLLIDING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def write_corpus(
    folder, document_rows: Iterable[tuple] = (), **tables: Iterable[tuple]
) -> str:
    """Write a corpus to ``folder`` and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        {"labels": (), "embeddings": (), "benchmark": ()} | tables
    ).items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")
    documents_table = arrow_table(
        SCHEMAS["documents"], make_document_rows(document_rows)
    )
    pq.write_table(documents_table, folder / "documents.parquet")
    return str(folder)


def read_text_rows(folder: str, table_name: str = "documents") -> list[tuple]:
    """Read (id, text) tuples from a corpus's documents or benchmark table."""
    columns = [SCHEMAS[table_name].split()[0], "text"]
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=columns)
    return list(zip(*table.to_pydict().values(), strict=True))


def encode_text(tokenizer_file: str, text: str | None) -> list[int]:
    return _tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))

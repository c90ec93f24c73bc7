import random
from collections import Counter

from brokerpulse.llm.line_rules import clean_lines, with_word_statistics
from brokerpulse.llm.queries import line_quality
from tests.llm.support import (
    documents,
    generate_text,
    add_colliding_columns,
    split_words,
)
from tests.support import sort_rows, plan_of, collect_sorted

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Synthetic lines mapped to the rule each one fails, or None if it passes.
LINES = {
    "Home | News | Sport | Weather.": "navigation",
    "Start > Shoes > Boots": "navigation",
    "  Read more...": "navigation",
    "« PRÉCÉDENT.": "navigation",
    "Weiterlesen...": "navigation",
    "¡Leer más!": "navigation",
    "Beispiel GmbH. Alle Rechte vorbehalten.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "Este sitio utiliza cookies.": "boilerplate",
    "© 2020 Example Ltd. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without any full stop": "punctuation",
    "BUY!! THIS!! NOW!! PLEASE!!": "punctuation",
    "free$$$ cash### here.": "punctuation",
    "They went home.": None,
    "Read more books, and write to me at once. someone@example.com": None,
    "It was loud!! Nobody minded.": None,
    "If a > b and b > c, then the first of the three is plainly the largest of them all.": None,
    "今日は晴れです。": None,
    "Покупатели нашли новое предложение в разделе Home.": None,
    "他们在网站上点击了 Search.": None,
    f"The privacy policy was discussed, {'and then some more, ' * 10}at length.": None,
    "": None,
}


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark, mixed, mixed_rows):
    result = line_quality(spark, mixed).collect()
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in mixed_rows]
    assert sort_rows(tuple(row)[:6] for row in result) == sort_rows(expected)
    for row in result:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_overlapping_repeats_count_each_word_once(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aab", k=length)) for length in range(60)] + [
        "a " * 9
    ]
    stats_df = with_word_statistics(
        add_colliding_columns(documents(spark, enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(stats_df, "doc_id", *STATISTICS) == expected


def test_lines_are_removed_by_expected_rule(spark):
    for row in clean_lines(documents(spark, enumerate(LINES))).collect():
        failed_rules = [
            rule for rule in set(LINES.values()) - {None} if row[f"n_{rule}_lines"]
        ]
        assert (failed_rules or [None]) == [LINES[row.text]], row.text
        assert row.clean_text == ("" if failed_rules else row.text)


def test_document_is_rejected_only_if_too_little_text_remains(spark):
    body = f"{generate_text(1)}\n\n{generate_text(2)}"
    texts = [
        body,
        f"Menu\n{body}\nBack to top",
        "Fine..\nlost",
        "Fine.\nlost",
        None,
        "",
        " \n",
    ]
    cleaned_df = clean_lines(add_colliding_columns(documents(spark, enumerate(texts))))
    assert collect_sorted(cleaned_df, "doc_id", "clean_text", "kept") == [
        (0, body, True),
        (1, body, True),
        (2, "Fine..", True),
        (3, "Fine.", False),
        (4, "", False),
        (5, "", False),
        (6, " \n", False),
    ]


def test_rules_agree_with_quality_labels(spark, small):
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    result_pdf = (
        line_quality(spark, small)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    retention_by_quality = result_pdf.groupby("quality").kept.mean()
    assert retention_by_quality[1] > 0.99
    assert retention_by_quality[0] < 0.1


def test_plan_has_no_python_udfs_or_shuffles(spark, empty):
    result_df = line_quality(spark, empty)
    assert result_df.collect() == []
    assert not any(
        node in plan_of(result_df) for node in ("Python", "Arrow", "Pandas", "Exchange")
    )

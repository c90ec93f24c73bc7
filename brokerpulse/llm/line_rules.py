"""Line-level cleaning: remove lines that fail a rule, then flag documents that lose too much text.

All logic is built from row-level Spark SQL expressions. There are no shuffles or Python UDFs, so
neither a hot source nor a large group of duplicates can cause task skew.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from brokerpulse.llm.corpus import with_struct_fields

LineRule = Callable[[Column], Column]

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Sentence-ending punctuation in Latin, Chinese and Japanese, Arabic and Indic scripts.
SENTENCE_END = r"[.!?…。！？؟।]"
# A word that ends in two punctuation marks or symbols, as in "NOW!!" or "free$$$".
DECORATION = r"[!?#*$%&@^~=+]{2}(?!\S)"
# A standalone separator between menu items or breadcrumbs.
MENU_SEPARATOR = r" [|»›>•·](?!\S)"
# Link and button labels in English, German, French and Spanish, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "share",
    "log ?in",
    "sign (?:in|up)",
    "(?:about|contact) us",
    "read more",
    "back to top",
    "skip to (?:main )?content",
    *(
        "startseite",
        "menü",
        "suchen?",
        "zurück",
        "anmelden",
        "weiterlesen",
        "impressum",
    ),
    *(
        "accueil",
        "rechercher?",
        "suivant",
        "précédent",
        "se connecter",
        "lire la suite",
    ),
    *(
        "inicio",
        "menú",
        "buscar",
        "siguiente",
        "anterior",
        "iniciar sesión",
        "leer más",
    ),
)
# Phrases from legal footers, licence notices and consent banners, in the same four languages.
NOTICE_PHRASES = (
    "all rights reserved",
    r"(?:©|\(c\)|copyright) ?\d{4}",
    "(?:licensed|released) under",
    "spdx-license-identifier",
    "terms (?:of use|of service|and conditions)",
    "(?:privacy|cookie) policy",
    "(?:uses?|accept(?: all)?) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    *("alle rechte vorbehalten", "datenschutzerkl[äÄ]rung", "verwende[nt] cookies"),
    *(
        "tous droits r[éÉ]serv[éÉ]s",
        "politique de confidentialit",
        "utilis(?:e|ons) des cookies",
    ),
    *(
        "todos los derechos reservados",
        "pol[íÍ]tica de privacidad",
        "utiliza(?:mos)? cookies",
    ),
)
# Longer lines are treated as prose even if they contain a notice phrase.
NOTICE_CHARS = 200


def is_navigation(line: Column) -> Column:
    """Check whether a line is a link label or a delimited list of short menu items."""
    label_pattern = (
        rf"(?iu)^[^\p{{L}}\p{{N}}]*+(?:{'|'.join(MENU_LABELS)})[\s\p{{Punct}}»›]*+$"
    )
    return line.rlike(label_pattern) | _meets_match_density(
        line, MENU_SEPARATOR, chars=30
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether a line is short and contains a site boilerplate phrase."""
    return (length(line) <= NOTICE_CHARS) & line.rlike(
        f"(?i){'|'.join(NOTICE_PHRASES)}"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether a line has no sentence terminator or has excessive decorative punctuation."""
    return ~line.rlike(SENTENCE_END) | _meets_match_density(line, DECORATION, chars=30)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = 0.4,
) -> DataFrame:
    """Remove failing lines from each ``text`` and flag documents that lose more than ``max_loss``.

    Adds or replaces ``clean_text``, ``n_<rule>_lines`` (removed lines, counted under the first rule
    they fail), ``lost_share`` (fraction of line characters removed) and ``kept``. Blank lines pass,
    preserving paragraph breaks. Null text is treated as empty, and ``kept`` is false if no words
    remain. Each row is evaluated independently and in full, including duplicates. Empty input
    produces empty output.
    """

    def apply_rules(line: Column) -> Column:
        failed_rule = when(~line.rlike(WORD), lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line), name)
        return struct(line.alias("line"), failed_rule.alias("fault"))

    def summarise_lines(lines: Column) -> Column:
        def count_failures(name: str) -> Column:
            return size(F.filter(lines, lambda result: result["fault"] == name)).cast(
                "long"
            )

        def count_chars(results: Column) -> Column:
            return _total(transform(results, lambda result: length(result["line"])))

        passed = F.filter(lines, lambda result: result["fault"].isNull())
        removed = F.filter(lines, lambda result: result["fault"].isNotNull())
        return struct(
            array_join(passed["line"], "\n").alias("clean_text"),
            *[count_failures(name).alias(f"n_{name}_lines") for name in rules],
            (count_chars(removed) / greatest(count_chars(lines), lit(1))).alias(
                "lost_share"
            ),
        )

    cleaned = with_struct_fields(
        documents,
        _let(transform(split(_text_or_empty(), "\n"), apply_rules), summarise_lines),
    )
    return cleaned.withColumn(
        "kept", (col("lost_share") <= max_loss) & col("clean_text").rlike(WORD)
    )


def with_word_statistics(documents: DataFrame, window_size: int = 8) -> DataFrame:
    """Add word statistics for the full ``text``. All counts are 0 for null or empty text.

    Adds or replaces ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated n-gram of ``window_size`` words, including its first occurrence).
    """

    def compute_stats(words: Column) -> Column:
        lines = F.filter(split(_text_or_empty(), "\n"), lambda line: line.rlike(WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(_text_or_empty(), lit(SYMBOL)),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_windows(words, window_size),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return with_struct_fields(
        documents,
        _let(regexp_extract_all(_text_or_empty(), lit(WORD), 0), compute_stats),
    )


def is_short_or_repetitive(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Flag short or repetitive documents from ``with_word_statistics``; complements line rules."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def _count_words_in_repeated_windows(words: Column, window_size: int) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (window["words"] == before["words"]) | (
                window["words"] == after["words"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(window_size))

        return _total(transform(starts, non_overlapping_length))

    def with_start_index(window: Column, start: Column) -> Column:
        return struct(window.alias("words"), start.alias("start"))

    def count_repeated_words(windows: Column) -> Column:
        starts = _let(
            sort_array(transform(windows, with_start_index)), find_duplicate_starts
        )
        return when(
            _count_duplicates(windows) > 0, _let(starts, count_covered_words)
        ).otherwise(0)

    windows = transform(
        sequence(lit(0), size(words) - window_size),
        lambda start: concat_ws(
            " ", *[get(words, start + i) for i in range(window_size)]
        ),
    )
    return when(
        size(words) > window_size, _let(windows, count_repeated_words)
    ).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _meets_match_density(line: Column, pattern: str, chars: int) -> Column:
    return regexp_count(line, lit(pattern)) >= greatest(length(line) / chars, lit(2))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)

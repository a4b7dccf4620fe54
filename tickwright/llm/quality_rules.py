"""Heuristic quality rules: a table of thresholds, compiled into built-in Spark expressions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    endswith,
    exists,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    transform,
    try_divide,
    when,
)

from tickwright.llm.batches import WORD_PATTERN

REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to in a is that it for on was as be with have".split(),
    *"der die und den von zu das mit sich des auf für ist im".split(),
    *"de la le et les en un du une que est pour".split(),
    *"el y los del se las por con una para".split(),
)


class Rule(NamedTuple):
    """Inclusive bounds on one of `COUNT_COLUMNS`, or on its ratio to another.

    The rule passes if the text has fewer than `from_words` words or the denominator is zero.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def with_rule_verdicts(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add `COUNT_COLUMNS` for each full text, `failed_rules` (names, in rule order) and `kept`.

    Lines are split on line feeds and counted only if they contain a word. `n_dup_lines` counts
    lines that duplicate an earlier one, and `n_repeat_words` counts the words covered by any
    occurrence of a repeated word 5-gram. The symbols are `#*$%&|<>`.

    Rows are evaluated independently, without a shuffle, so duplicate rows get identical results.
    Null text is treated as empty: all its counts are 0. Existing columns with the same names as
    the added ones are replaced.
    """
    counts = _compute_text_counts(coalesce(text_col, lit("")), stop_words)
    passthrough = documents.drop(*COUNT_COLUMNS)
    # Spark inlines a projected expression into each later filter, but evaluates a generator once.
    with_counts = documents.select(passthrough["*"], inline(array(counts)))
    violations = array(*(when(_violates_rule(rule), rule.name) for rule in rules))
    failed = array_compact(violations).cast("array<string>")
    return with_counts.withColumns({"failed_rules": failed, "kept": size(failed) == 0})


def _violates_rule(rule: Rule) -> Column:
    value = try_divide(rule.measure, rule.per) if rule.per else col(rule.measure)
    out_of_bounds = (value < lit(rule.least)) | (value > lit(rule.most))
    return out_of_bounds & (col("n_words") >= rule.from_words)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` and its nested lambdas reference it."""
    return transform(array(value), body)[0]


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _evaluate_once(
                _word_ngrams(words), _count_repeated_ngram_words
            ),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching_lines(lines, startswith, "- ", "* ", "•"),
            "n_ellipsis_lines": _count_matching_lines(lines, endswith, "...", "…"),
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            all_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_matching_lines(
    lines: Column, predicate: Callable[[Column, Column], Column], *markers: str
) -> Column:
    def has_marker(line: Column) -> Column:
        trimmed = btrim(line, lit(" \t\r"))
        return exists(lit(list(markers)), lambda marker: predicate(trimmed, marker))

    return size(F.filter(lines, has_marker))


def _word_ngrams(words: Column) -> Column:
    def build_ngram(first_word: Column, start: Column) -> Column:
        return concat_ws(
            " ", first_word, *(words[start + i] for i in range(1, REPEAT_WINDOW))
        )

    ngram_count = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    return transform(F.slice(words, 1, ngram_count), build_ngram)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, so a long text costs O(n log n) rather than O(n^2).
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_entries, index + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, index: Column) -> Column:
            return F.least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, get_span_length), lit(0), lambda acc, n: acc + n
        )

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        _evaluate_once(
            _evaluate_once(sort_array(entries), find_duplicate_starts),
            count_covered_words,
        )
    )

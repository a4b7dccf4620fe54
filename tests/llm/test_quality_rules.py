import random
import re
from collections import Counter

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents_df, random_words, table
from tickwright.llm.quality_rules import COUNT_COLUMNS, Rule, with_rule_verdicts
from tickwright.llm.queries import rule_verdicts
from tickwright.llm.queries_sql import RULE_VERDICTS


def reference_counts(text: str) -> tuple:
    words = [word for word in re.split("[ \t-\r]", text) if word]
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def make_prose(seed: int, count: int) -> str:
    return " the ".join(random_words(seed, count))


def test_sample_matches_sql(spark, sample):
    assert_same_rows(rule_verdicts(spark, sample), run_sql(RULE_VERDICTS, sample))


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "a\n", "é#\t", "\n", "😀\x0b"]
    texts = [
        "".join(rng.choices(parts, k=size)) for size in [*range(60), 200_000]
    ] + EDGE_CASE_TEXTS
    actual = collect_by_key(
        with_rule_verdicts(make_documents_df(spark, texts)).drop("text"), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in COUNT_COLUMNS[:5]
        ) == reference_counts(text or "")


def test_each_rule_flags_only_its_own_violation(spark):
    cases = {
        make_prose(0, 40): [],
        make_prose(0, 5): ["too_short"],
        f"{make_prose(1, 10)} {make_prose(1, 10)}": ["repeated_phrases"],
        " ".join(word * 5 for word in random_words(2, 20)): ["word_length"],
        make_prose(3, 20).replace("the", "the|"): ["symbols"],
        " ".join(random_words(4, 60)): ["few_stop_words"],
        make_prose(5, 40) + "\nagain" * 4: ["repeated_lines"],
        "\n".join(f" - {make_prose(seed, 3)}" for seed in range(9)): ["bullet_lines"],
        "\n".join(f"{make_prose(seed, 3)}… " for seed in range(9)): ["cut_off_lines"],
    }
    actual = collect_by_key(
        with_rule_verdicts(make_documents_df(spark, list(cases))), "text"
    )
    assert {text: row.failed_rules for text, row in actual.items()} == cases
    assert [text for text, row in actual.items() if row.kept] == [make_prose(0, 40)]


def test_rule_bounds_are_inclusive(spark):
    rules = [Rule("third", "n_symbols", "n_words", least=1 / 3, most=1 / 3)]
    result_df = with_rule_verdicts(
        make_documents_df(spark, ["# b c", "# b", "# b c d", None]), rules
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_handles_conflicting_columns_duplicates_and_empty_input(spark):
    ddl = "text string, kept string, n_words string, `a.b` int, words int"
    df = table(spark, ddl, [("one two", "x", "y", 1, None)] * 2)
    result_df = with_rule_verdicts(df)
    assert (
        collect_sorted_tuples(result_df, "kept", "n_words", "`a.b`", "words")
        == [(False, 2, 1, None)] * 2
    )
    assert with_rule_verdicts(df.limit(0)).collect() == []


def test_filter_computes_counts_once_without_python_udfs_or_shuffle(spark, sample):
    plan = get_physical_plan(rule_verdicts(spark, sample).filter("kept"))
    assert not re.search("Python|Exchange", plan)
    assert plan.count("split(") == 1

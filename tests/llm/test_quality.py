"""Test quality rules against hand-computed values and reference implementations in Python and SQL."""

import re
from collections import Counter

import duckdb
import pytest

from starsift.llm import jobs
from starsift.llm.jobs_sql import QUALITY_CHECKS_SQL
from starsift.llm.quality import QualityRule, apply_quality_rules
from tests.comparison import assert_matches_sql, rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
    split_words,
    get_physical_plan,
    generate_text,
    words,
)


def compute_reference_counts(text):
    tokens = split_words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_hand_computed_values(spark):
    text = "The cat sat\n\n- the cat sat ...\r\nThe cat sat\n# é"
    (row,) = apply_quality_rules(create_documents_df(spark, [(1, text)])).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_stop_words,
        row.n_repeat_words,
    ) == (13, 33, 1, 3, 6)
    assert (row.n_lines, row.n_dup_lines, row.n_bullet_lines, row.n_ellipsis_lines) == (
        4,
        1,
        1,
        1,
    )
    assert (row.dup_line_ratio, row.failed_rules, row.kept) == (
        0.25,
        ["n_words"],
        False,
    )


def test_edge_case_counts_match_python_reference(spark):
    records = [
        *make_edge_case_rows(),
        (1, "a a a"),
        (2, "a a a a"),
        (3, "a b c x a b c"),
        (4, "x\n x\nx\n \n \nx\r"),
    ]
    result = collect_with_clutter(
        apply_quality_rules(with_extra_columns(create_documents_df(spark, records)))
    )
    assert len(result) == len(records)
    for row in result:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == compute_reference_counts(row.text)
    assert {row.doc_id for row in result if row.kept} == {None, 9008, 9010}


def test_each_rule_rejects_only_the_text_that_violates_it(spark):
    lines = generate_text(1, 120).split("\n")
    failing_text_by_rule = {
        "n_words": generate_text(2, 49),
        "mean_word_length": " ".join(
            word * 4 if len(word) == 6 else word for word in words(3, 100)
        ),
        "symbol_ratio": generate_text(4, 100).replace("a ", "a### "),
        "stop_word_ratio": " ".join(word for word in words(5, 100) if len(word) == 6),
        "repeat_word_ratio": " ".join(words(6, 30) * 3),
        "dup_line_ratio": generate_text(7, 100, 100) + "\nmenu" * 10,
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}…" for line in lines),
    }
    result_df = apply_quality_rules(
        create_documents_df(
            spark, enumerate([*failing_text_by_rule.values(), generate_text(8, 50)])
        )
    )
    assert rows(result_df.orderBy("doc_id"), "failed_rules", "kept") == [
        *(([name], False) for name in failing_text_by_rule),
        ([], True),
    ]


def test_thresholds_and_stop_words_are_configurable(spark):
    docs_df = create_documents_df(spark, [(1, "ja nee"), (2, "nee"), (3, "ja nee nee")])
    result_df = apply_quality_rules(
        docs_df,
        [("n_words", None, 2), QualityRule("stop_word_ratio", at_least=0.5)],
        ["ja"],
    )
    assert rows(result_df.filter("kept"), "doc_id") == [(1,)]
    assert apply_quality_rules(result_df, []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(docs_df, [QualityRule("charm", 1)])


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []


def test_filtering_uses_single_pass_of_built_in_functions(spark, small_shop):
    plan = get_physical_plan(
        apply_quality_rules(jobs.read_table(spark, small_shop)).filter("kept")
    )
    assert plan.count("xxhash64") == 1 and not re.search("Exchange|Python|Join", plan)


def test_job_matches_reference_sql(spark, small_shop):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_shop}/documents.parquet").create_view(
            "documents"
        )
        assert_matches_sql(
            jobs.quality_rules(spark, small_shop), connection, QUALITY_CHECKS_SQL
        )


def test_filter_results_match_quality_labels(spark, small_shop):
    result_df = jobs.quality_rules(spark, small_shop).join(
        jobs.read_table(spark, small_shop, "labels"), "doc_id"
    )
    assert set(
        rows(result_df.filter("n_words >= 50 AND NOT base_failed"), "quality", "kept")
    ) == {(0, False), (1, True)}

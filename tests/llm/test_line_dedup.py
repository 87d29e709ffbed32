"""Test that winnowing removes the same lines as a brute-force comparison of all line windows."""

import random

import pytest

import corpus_pipeline
from starsift.llm import jobs
from starsift.llm.line_dedup import remove_repeated_runs
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
)


def deduplicate_lines_brute_force(texts, min_run):
    seen, cleaned = set(), []
    for text in texts:
        lines, duplicate_positions = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - min_run + 1):
            window = tuple(
                lines[index].strip()
                for index in nonblank_indices[start : start + min_run]
            )
            if window in seen:
                duplicate_positions.update(range(start, start + min_run))
            seen.add(window)
        removed_indices = {nonblank_indices[pos] for pos in duplicate_positions}
        removed_indices.update(
            index
            for pos in duplicate_positions
            if pos + 1 in duplicate_positions
            for index in range(nonblank_indices[pos], nonblank_indices[pos + 1])
        )
        cleaned.append(
            (
                "\n".join(
                    line
                    for index, line in enumerate(lines)
                    if index not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return cleaned


def test_removes_repeated_runs_and_reports_line_ranges(spark):
    texts = ["a\nb\nc\nd", "x\n b\r\n\nc\nd\ny\na", "a\nb", "p\nq\nr\np\nq"]
    result_df = remove_repeated_runs(
        create_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert rows(result_df, "text", "removed_runs", "n_removed_lines") == [
        ("a\nb\nc\nd", [], 0),
        ("x\ny", [(1, 4), (6, 6)], 5),
        ("", [(0, 1)], 2),
        ("p\nq\nr", [(3, 4)], 2),
    ]


def test_job_and_pipeline_remove_single_boilerplate_line(spark, tmp_path):
    # This notice is synthetic test data.
    notice = "All rights reserved."
    texts = [f"a\n{notice}\nb", f"c\n{notice}\nd", notice, "e\nf\ne"]
    docs_df = create_documents_df(spark, enumerate(texts))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for result_df in jobs.line_dedup(
        spark, str(tmp_path)
    ), corpus_pipeline.remove_repeated_lines(spark, docs_df, ""):
        assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
            texts[0],
            "c\nd",
            "",
            "e\nf",
        ]


@pytest.mark.parametrize("min_run", [1, 2, 4])
def test_matches_brute_force_with_high_frequency_lines(spark, as_if_large, min_run):
    rng = random.Random(min_run)
    line_pool = [
        "",
        " ",
        *["common"] * 8,
        *(f"line {index}" for index in range(48 // min_run)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(20))) for _ in range(300)]
    result_df = remove_repeated_runs(
        create_documents_df(spark, enumerate(texts)), min_run
    ).orderBy("doc_id")
    assert rows(result_df, "text", "n_removed_lines") == deduplicate_lines_brute_force(
        texts, min_run
    )


def test_removes_only_duplicate_text_from_edge_case_rows(spark):
    long_text = dict(make_edge_case_rows())[9010]
    duplicates = [
        (9999, long_text),
        (None, long_text + "\nown"),
        (1, "again\n" * 20_000),
    ]
    result = collect_with_clutter(
        remove_repeated_runs(
            with_extra_columns(
                create_documents_df(spark, [*make_edge_case_rows(), *duplicates])
            )
        )
    )
    assert_same_rows(
        [row[:2] for row in result],
        [*make_edge_case_rows(), (9999, ""), (None, "own"), (1, "again\n")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(create_documents_df(spark, [])).collect() == []

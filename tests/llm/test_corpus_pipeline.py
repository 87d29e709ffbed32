"""Test that every pipeline stage is applied and that clean documents are unchanged."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm import jobs
from starsift.scratch import materialize
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def test_sequences_contain_only_clean_text(spark, tmp_path):
    footer = generate_text(1, 24)
    article = generate_text(2, 2_000, 2_000)
    quotation = generate_text(3, 80, 80)
    expected = {
        1: f"{generate_text(4, 100)}\n{footer}",
        2: generate_text(5, 100),
        3: article,
        6: quotation,
        7: generate_text(6, 100),
    }
    raw_texts = {
        **expected,
        2: f"{expected[2]}\n{footer}",
        4: f"{article} reprinted",
        5: "### too short",
    }
    raw_texts[7] = f"{quotation} {expected[7]}"
    create_documents_df(spark, raw_texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    actual = defaultdict(list)
    for chunk in (
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).orderBy("piece").collect()
    ):
        actual[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(jobs.get_vocabulary_path(jobs.WORD_VOCABULARY)))
    assert actual == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected.items()
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    input_columns = {
        "n_chars": lit(None).cast("long"),
        **{name: lit("own") for name in ("kept", "n_words", "removed_runs")},
    }
    docs_df = materialize(
        with_extra_columns(
            create_documents_df(
                spark, [*make_edge_case_rows(5_000), (9999, generate_text(9008, 80))]
            )
        ).withColumns(input_columns)
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    row_counts = {}
    for name, stage in cleaning_stages:
        result_df = stage(spark, docs_df, "")
        assert result_df.dtypes == docs_df.dtypes
        output_rows = collect_with_clutter(result_df)
        assert all(
            row.kept == row.n_words == row.removed_runs == "own" for row in output_rows
        )
        assert all(row.n_chars in (None, len(row.text or "")) for row in output_rows)
        row_counts[name] = len(output_rows)
    assert row_counts == {
        "quality_rules": 7,
        "line_dedup": 17,
        "simhash_near_dedup": 11,
        "substring_dedup": 17,
    }
    assert (
        Counter(row.piece for row in packing_stage(spark, docs_df, "").collect())[0]
        == 17
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []

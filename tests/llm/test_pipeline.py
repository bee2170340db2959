"""Test the pipeline end to end on the sample corpus with injected cases, edge-case rows and empty input."""

from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm.documents import settle
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_removes_its_injected_cases_and_keeps_clean_document(
    spark, sample_dir, sample_rows, tokenizer
):
    clean_text = generate_text(1, 4000)
    # Synthetic cases: a toxic text, a duplicate that differs only in whitespace, and a near-duplicate.
    injected = {
        -4: clean_text,
        -3: f"{generate_text(2, 50)} idiot moron loser",
        -2: clean_text.replace(" ", "\n"),
        -1: f"{clean_text} end",
    }
    docs = create_docs_df(
        spark,
        [
            *sample_rows,
            *((doc_id, text, "en", "src1") for doc_id, text in injected.items()),
        ],
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            settle(stage(spark, results[-1] if results else docs, sample_dir))
        )
    *filtered_dfs, mixed_df, tokenized_df = results
    assert all(result.dtypes == docs.dtypes for result in [*filtered_dfs, mixed_df])
    remaining_ids = [
        sorted(row.doc_id for row in result.filter("doc_id < 0").collect())
        for result in filtered_dfs
    ]
    assert remaining_ids == [[-4, -2, -1], [-4, -1], [-4]]
    before_mix = to_multiset(filtered_dfs[-1])
    after_mix = to_multiset(mixed_df)
    assert after_mix.keys() < before_mix.keys() and 1 < max(after_mix.values()) <= 3
    word_counts = [
        sum(len(row[1].split()) for row in rows.elements())
        for rows in (before_mix, after_mix)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.01)
    token_counts = (
        (row[0], len(tokenizer.encode(row[1]).ids)) for row in after_mix.elements()
    )
    assert to_multiset(tokenized_df.select("doc_id", "n_tokens")) == to_multiset(
        token_counts
    )


def test_last_stage_stores_all_tokens_for_every_row(
    spark, odd_docs, sample_dir, tokenizer
):
    def expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        id_bytes = np.array(ids, "<u4").tobytes()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            id_bytes,
            sha256(id_bytes).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    _, last_stage = corpus_pipeline.STAGES[-1]
    assert to_multiset(settle(last_stage(spark, odd_docs, sample_dir))) == to_multiset(
        expected_row(*row[:2]) for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_end_to_end(spark, tmp_path, rows):
    with_conflicting_columns(create_docs_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [(5, 0), (None, None)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "id_bytes",
        "ids_sha256",
        "decoded_sha256",
    ]
    ids = {row.doc_id for row in result.collect()}
    assert bool(ids) == bool(rows) and not ids & {2, 3, 5}

"""End-to-end pipeline tests on a corpus with injected test cases. The email address is synthetic."""

import random

import tokenizers

import corpus_pipeline
from svframes.llm import jobs
from svframes.llm.tables import read_table, resolve_vocabulary_path
from tests.llm.corpus import (
    write_input_tables,
    frame,
    make_edge_case_rows,
    generate_prose,
    collect_sorted,
    sort_rows,
)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = {doc_id: generate_prose(rng, 120) for doc_id in range(100, 180)}
    low_quality_texts = {
        doc_id: generate_prose(rng, 120).upper().replace(" ", "!! ")
        for doc_id in range(200, 240)
    }
    question = generate_prose(rng, 30)
    injected_texts = {
        300: clean_texts[100],
        301: f"{generate_prose(rng, 90)} {question}",
        302: f"{generate_prose(rng, 120)} ann@example.org",
    }
    docs = frame(
        spark,
        [
            *(clean_texts | low_quality_texts | injected_texts).items(),
            *make_edge_case_rows([generate_prose(rng, 30_000)]),
        ],
    )
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_input_tables(
        tmp_path,
        labels=[
            (doc_id, int(doc_id in clean_texts))
            for doc_id in clean_texts | low_quality_texts
        ],
        benchmark=[(1, question)],
    )

    encoded_df = corpus_pipeline.run(
        spark, str(tmp_path), out_dir=str(tmp_path / "out")
    )
    stage_dfs = [
        read_table(spark, str(tmp_path / "out"), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, str(tmp_path), "documents").dtypes
        for df in stage_dfs
    )
    texts_by_stage = [
        dict(collect_sorted(df.filter("doc_id >= 100"), "doc_id", "text"))
        for df in stage_dfs
    ]
    assert [set(stage_texts) - set(clean_texts) for stage_texts in texts_by_stage] == [
        {300, 301, 302},
        {301, 302},
        {302},
        {302},
    ]
    assert clean_texts.items() <= texts_by_stage[-1].items()
    assert texts_by_stage[-1][302].endswith(" [EMAIL]")
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_vocabulary_path(None, jobs.WORD_VOCABULARY)
    )
    final_rows = collect_sorted(stage_dfs[-1], "doc_id", "text")
    expected = (
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in final_rows
    )
    assert collect_sorted(encoded_df, "doc_id", "token_ids") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()

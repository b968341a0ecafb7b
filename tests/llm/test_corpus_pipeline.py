"""Test that each pipeline stage affects only the injected documents that target it."""

from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from dimweave.runtime import cut_lineage
from tests.llm import corpus


def test_injected_documents_are_dropped_or_modified_at_expected_stage(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    benchmark_text = corpus.read_input_rows(data_dir, "benchmark")[0]["text"]
    clean, duplicate, pii, contaminated, low_quality = (
        corpus.generate_text(seed, 200) for seed in range(5)
    )
    # The email address is fictitious.
    injected_texts = {
        -1: clean,
        -2: low_quality.replace(" ", " | "),
        -3: None,
        -4: duplicate,
        -5: f"{duplicate} with a new ending",
        -6: duplicate,
        -7: f"{contaminated} {benchmark_text}",
        -8: f"{pii} jo@example.org",
    }
    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    injected_df = corpus.create_documents_df_with_ids(
        spark, [*injected_texts.items(), (-1, clean)]
    )
    docs_df = corpus.with_clashing_columns(
        source_df.unionByName(injected_df, allowMissingColumns=True), "kept"
    )
    expected_dtypes = docs_df.dtypes
    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes and corpus.has_clashing_columns_intact(
            docs_df
        )
        docs_df = cut_lineage(stage(spark, docs_df, data_dir))
        ids_after_stage.append(
            sorted(-row.doc_id for row in docs_df.filter("doc_id < 0").collect())
        )
    assert ids_after_stage == [[1, 1, 4, 5, 6, 7, 8], [1, 6, 7, 8], *[[1, 6, 8]] * 3]
    token_ids = docs_df.filter("doc_id = -8").first().token_ids
    assert (
        Tokenizer.from_file(corpus.get_tokenizer_path()).decode(token_ids)
        == f"{pii} [EMAIL]"
    )


def test_every_stage_handles_empty_input(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    empty_df = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_retains_most_documents_and_encodes_losslessly(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    encoded_df = corpus_pipeline.run(spark, data_dir)
    is_valid = expr("is_lossless AND n_tokens = size(token_ids)")
    assert (
        encoded_df.count()
        == encoded_df.filter(is_valid).count()
        > len(corpus.read_input_rows(data_dir)) / 2
    )

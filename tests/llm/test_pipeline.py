import corpus_pipeline
from churnlens.llm import bpe
from churnlens.llm.__main__ import main
from churnlens.llm.corpus import DOCUMENTS, read_documents
from churnlens.llm.queries import load_default_vocabulary
from tests.llm.texts import to_multiset, apply_word_edits, prose


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, frame, tmp_path
):
    clean = {i: prose(i, 200) for i in range(10)}
    benchmark_text = prose(99, 30)
    noisy = {i: prose(i, 100).replace(" ", "### ") for i in range(10, 16)}
    # The password below is a dummy test value.
    texts = (
        clean
        | noisy
        | {
            20: "too short",
            21: clean[0],
            22: apply_word_edits(clean[1], 0, 1),
            23: f"{prose(23, 90)} {benchmark_text}",
        }
    )
    texts |= {24: f"{prose(24, 90)} password=made-up-for-this-test.", 25: None}
    DOCUMENTS.conform(frame(list(texts.items()))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in clean), 0) for doc_id in clean | noisy]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    decoded = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), load_default_vocabulary()
    )
    assert to_multiset(decoded) == to_multiset(
        [*clean.items(), (24, f"{prose(24, 90)} [REDACTED]")]
    )


def test_every_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_docs, no_docs
):
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd_docs, sample_dir)
        assert name == "bpe" or result.columns == list(DOCUMENTS.columns)
        assert stage(spark, no_docs, sample_dir).count() == 0
        counts[name] = len(result.collect())
    # Of the 19 rows, ten are prose with at least 50 words, and five duplicate another row.
    assert counts == {
        "quality_rules": 10,
        "near_duplicates": 14,
        "decontamination": 19,
        "secret_scan": 19,
        "bpe": 19,
    }


def test_cli_runs_query_by_name(spark, sample_dir, tmp_path):
    main(["token_digests", "--data", sample_dir, "--output", f"{tmp_path}/out"], spark)
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == read_documents(spark, sample_dir).count()
    )

"""The corpus pipeline on a small folder written for the test."""

import os

import pytest

import corpus_pipeline

WORDS = [f"the w{n} of" for n in range(300)]


@pytest.fixture
def folder(tmp_path_factory, spark):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = "what is the name of the large river that flows through the old town and into the cold northern sea"
    prose = [" ".join(WORDS[n:n + 80]) + "." for n in range(0, 200, 40)]
    # The mail address is made up for the test.
    texts = [*prose, prose[0], None, "", "too short", prose[1] + " " + item, prose[2] + " new words write to jane@example.com " + " ".join(WORDS[250:])]
    docs = spark.createDataFrame([(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.limit(0).write.parquet(f"{path}/none/documents.parquet")
    for target in (path, f"{path}/none"):
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{target}/benchmark.parquet")
    return path


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_all_stages(spark, folder):
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {0, 1, 2, 3, 4, 10}
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0

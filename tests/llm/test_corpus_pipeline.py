"""The whole pipeline over texts made up for this test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import odd_texts, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int) -> str:
    """Words in sentences, as the quality rules expect of a text."""
    split = words(seed, 150)
    return ". ".join(" ".join(split[i: i + 10]).capitalize() for i in range(0, 150, 10)) + "."


def test_all_stages(spark, tmp_path):
    good = [(k, prose(k), "en", "a", 1) for k in range(40)]
    junk = [(100 + k, "%$ ## " * 60, "en", "a", 1) for k in range(10)]
    odd = [(200 + k, t, None, None, None) for k, t in enumerate(odd_texts())]
    copies = [(300, good[3][1], "en", "b", 1), (301, good[3][1] + " End.", "de", None, 1), good[5], good[5]]
    docs = spark.createDataFrame(good + junk + odd + copies, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, 0) for k in range(40)] + [(100 + k, 0, 0) for k in range(10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, str(tmp_path))
        assert after.columns == docs.columns
        assert after.exceptAll(left).isEmpty(), name
        left = spark.createDataFrame(after.collect(), SCHEMA)
        ids = sorted(r["doc_id"] for r in left.collect())
        assert set(range(40)) <= set(ids) and not set(range(100, 110)) & set(ids), name
    assert len(ids) == len(set(ids)) and not {300, 301} & set(ids)

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in packed.select("doc_id").distinct().collect()) == ids
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("tokens"))
    assert whole.where("n <> tokens").isEmpty()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Every stage of the corpus pipeline on odd documents. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = " ".join(f"bench{n}" for n in range(30))


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilnorstué", k=draw.randint(2, 9))) for _ in range(words))


def documents(spark):
    texts = [prose(1, 80), prose(1, 80), prose(2, 90) + "\n" + PASSAGE, None, "", prose(3, 40_000), "😀 " + prose(4, 60)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, prose(5, 70), None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    clashing = ["base", "stretches", "removed", "kept_bytes", "hit_spans", "n_words", "kept", "clean_text", "row", "others", "component_id"]
    return docs.withColumns({c: F.lit("own") for c in clashing})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_clean_documents(spark, tmp_path, name, stage):
    docs = documents(spark)
    spark.createDataFrame([("item", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = stage(spark, docs, str(tmp_path))
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r.base == r.n_words == r.kept == r.removed == "own" for r in rows)
    texts = {r.doc_id: r.text for r in rows}
    assert texts[5] == prose(3, 40_000) and texts[6] == "😀 " + prose(4, 60) and texts[None] == prose(5, 70)
    assert (PASSAGE in texts[2]) == (name != "benchmark decontamination")
    assert (1 in texts) == (name in ("quality rules", "benchmark decontamination"))
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_encoding_keeps_all_documents(spark, tmp_path):
    docs = documents(spark)
    out = corpus_pipeline.encoded(spark, docs, str(tmp_path))
    assert out.count() == docs.count() and out.where("size(ids) = 0").isEmpty()

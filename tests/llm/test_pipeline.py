"""The corpus pipeline from documents to packed pieces, with ids that are missing or shared."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_unique_ids_stay(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert corpus_pipeline.with_unique_ids(docs) is docs


def test_missing_and_shared_ids_are_replaced(spark):
    rows = [(-5, "a"), (3, "b"), (3, "c"), (None, "d"), (None, "e"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.with_unique_ids(docs).collect()
    assert sorted(r.text or "" for r in got) == ["", "a", "b", "c", "d", "e"]
    assert len({r.doc_id for r in got}) == 6
    for r in got:
        assert r.doc_id == {"a": -5, None: 8}.get(r.text, r.doc_id)
        assert r.text in ("a", None) or r.doc_id < -5


def test_packs_kept_documents_only(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert not pieces.isEmpty()
    assert pieces.join(docs, "doc_id", "left_anti").isEmpty()


def test_no_text_is_lost_for_its_id(spark, sf001, tmp_path, monkeypatch):
    """Texts whose ids are gone or shared are judged one by one; copies and leaks among them go."""
    # The quality stage draws by chance and is left out.
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:])
    leak = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    # Made up for the test: texts of unlike words.
    texts = [" ".join(f"{start}{word}" for word in range(60)) for start in ("river", "stone", "light", "garden")]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[3]), (None, leak), (3, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == len(texts)

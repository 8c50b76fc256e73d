"""The stages of the corpus pipeline, one after the other with and without writing in between."""

import corpus_pipeline
from salescast.session import run_folder
from salescast.sources.tables import table_path


def test_stages_can_be_chained_without_writing(spark, sf0001):
    docs = spark.read.parquet(table_path(sf0001, "documents"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    chained = {r.doc_id: r.tokens for r in docs.collect()}
    written = {r.doc_id: r.tokens for r in corpus_pipeline.run(spark, sf0001).collect()}
    assert written and chained == written


def test_pipeline_cleans_and_encodes(spark, sf0001):
    # made-up documents
    prose = [r.text for r in spark.read.parquet(table_path(sf0001, "documents")).where("lang = 'en' and n_chars > 900").orderBy("doc_id").limit(3).collect()]
    item = "which of these seven rivers runs through the old town of the little country that has no sea"
    docs = [(1, prose[0]), (2, prose[1]), (3, prose[0]), (4, item), (5, None), (6, "... 123"), (7, prose[2] + "\n" + prose[1])]
    folder = run_folder(spark, "test_corpus")
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in docs]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, dropped string").write.parquet(table_path(folder, "documents"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(table_path(folder, "benchmark"))
    kept = {r.doc_id: r.round_trip for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept.keys() <= {1, 2, 7} and kept.keys() >= {1, 2} and all(kept.values())


def test_an_empty_corpus_gives_no_tokens(spark, sf0001):
    folder = run_folder(spark, "test_corpus")
    for name in ("documents", "benchmark"):
        spark.read.parquet(table_path(sf0001, name)).limit(0).write.parquet(table_path(folder, name))
    assert corpus_pipeline.run(spark, folder).count() == 0

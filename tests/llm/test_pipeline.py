"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from srcprov.llm.rows import documents, stored


def test_stages_keep_columns_and_one_row_of_each_text(spark, odd):
    docs = documents(spark, odd)
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stored(stage(spark, docs, odd))
        assert left.columns == docs.columns and 0 < left.count() <= docs.count(), name
        docs = left
    assert docs.selectExpr("coalesce(text, '') t").distinct().count() == docs.count()
    mixed = stored(corpus_pipeline.mix_languages(spark, docs, odd))
    assert mixed.columns == docs.columns and mixed.distinct().count() == docs.count()
    assert corpus_pipeline.encode(spark, mixed, odd).count() == mixed.count()


def test_odd_and_empty_tables_pass_every_stage(spark, odd_docs, no_docs, odd):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, odd))


def test_texts_survive_missing_and_repeated_ids(spark, odd_docs, odd):
    """Each distinct text stays once, whatever its id; the rows are made up."""
    more = [(None, "three small boats left the harbour at dawn"), (None, "nobody had watered the garden since june"),
            (8, "the committee will meet again on monday"), (8, "fresh bread is sold behind the station"),
            (8, "fresh bread is sold behind the station"), (9, None), (9, "")]
    docs = odd_docs.unionByName(spark.createDataFrame(more, "doc_id bigint, text string"), allowMissingColumns=True)
    want = sorted(r[0] for r in docs.selectExpr("coalesce(text, '') t").distinct().collect())
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        docs = stored(stage(spark, docs, odd))
        assert sorted(r.text or "" for r in docs.collect()) == want

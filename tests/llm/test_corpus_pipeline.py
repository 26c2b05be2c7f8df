import corpus_pipeline


def test_stages_pass_documents_on(spark, docs, no_docs):
    for start in (docs, no_docs):
        df = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, df, "")
            assert after.schema == start.schema
            df = after
        last = corpus_pipeline.STAGES[-1][1](spark, df, "")
        assert "token_ids" in last.columns
        assert last.count() == df.count()

"""The whole pipeline over a small corpus: every stage's result is what the next one works on."""

import corpus_pipeline
from tests.llm.made_up import documents, words


def test_pipeline_keeps_good_texts_once_and_encodes_them(spark, scratch):
    good = [" ".join(words(k, 60)) for k in range(30)]
    texts = good + good[:5] + [good[6] + " more"] + ["too short", None, "", "again and again " * 40]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(30)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))
    encoded = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in encoded} <= set(range(30)) and len(encoded) >= 30
    assert all(r.exact and r.n_tokens == len(r.ids) > 0 for r in encoded)

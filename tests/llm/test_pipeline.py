from collections import Counter

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_run_end_to_end(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, sf0001).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] > sizes[2] == sizes[3] == sizes[4] > 0.7 * sizes[0]
    mixed = run(spark, sf0001).collect()
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in docs.collect()}
    assert max(Counter((r.doc_id, r.copy) for r in mixed).values()) == 1

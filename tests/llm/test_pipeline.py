from collections import defaultdict

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns[: len(columns)] == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] and sizes[4] == sizes[5]
    slots = defaultdict(list)
    for r in docs.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert sum(labels.get(r.doc_id) == 0 for r in docs.collect()) <= 0.05 * docs.count()


def test_odd_and_empty_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
    empty = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0

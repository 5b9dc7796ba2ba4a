"""The corpus pipeline on a small table, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from spendlens.llm.common import stored
from tests.llm.samples import ODD_TEXTS, documents, prose


def test_stages_drop_what_they_should(spark, scratch):
    item = prose(99, 30)
    texts = [*ODD_TEXTS, *[prose(i, 60) for i in range(30)], prose(5, 60) + " more", f"{prose(77, 40)} {item}"]
    docs = documents(spark, texts, lang=["en"] * len(texts))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, docs, scratch), name)
        assert after.columns[: len(docs.columns)] == docs.columns
        docs, before = after, docs
        kept.append({r.doc_id for r in docs.collect()})
    prose_ids = set(range(len(ODD_TEXTS), len(ODD_TEXTS) + 30))
    assert not kept[0] & {0, 1, 2} and prose_ids <= kept[0]
    assert prose_ids <= kept[1] and len(ODD_TEXTS) + 30 not in kept[1]
    assert len(texts) - 1 in kept[1] and len(texts) - 1 not in kept[2] and prose_ids <= kept[2]
    assert after.columns[-2:] == ["shard", "slot"] and after.count() == before.count()

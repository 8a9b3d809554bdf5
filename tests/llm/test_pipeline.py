"""The stages from documents to token files, each on what the one before it kept."""

import corpus_pipeline
from fieldwork.llm import simhash
from fieldwork.sources import read_table


def test_each_stage_acts_on_what_the_one_before_kept(spark, data_root, tmp_out):
    data_dir = f"{data_root}/sf0.01"
    docs = read_table(spark, data_dir, "documents")
    whole = {r.doc_id: r for r in docs.collect()}
    benchmark = [r.text for r in read_table(spark, data_dir, "benchmark").collect()]
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_out}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        kept[name] = {r.doc_id for r in docs.collect()}
        assert kept[name] <= {r.doc_id for r in before.select("doc_id").collect()}
        if name != "token files":
            assert docs.columns == before.columns
            assert all(whole[r.doc_id] == r for r in docs.collect())
        if name == "near duplicates":
            groups = simhash.near_duplicates(before).select("component_id").distinct().count()
            assert docs.count() == groups < before.count()
        if name == "benchmark decontamination":
            assert not [r.doc_id for r in docs.collect() if any(b and b in (r.text or "") for b in benchmark)]
    labels = {r.doc_id: r.toxic for r in read_table(spark, data_dir, "labels").collect() if r.doc_id in whole}
    toxic, clean = ({i for i, label in labels.items() if label == side} for side in (1, 0))
    # few labels to learn from at this size: most toxic documents go, and clean ones stay
    assert len(toxic & kept["toxicity"]) < len(toxic) / 2
    assert len(clean & kept["toxicity"]) >= 0.98 * len(clean)
    assert kept["token files"] == kept["mixing"]

"""The corpus pipeline on small made-up documents."""

import corpus_pipeline
from tests.llm.texts import sentence


def test_each_stage_keeps_what_it_should(spark, scratch_dir):
    passage = sentence(900, 30)
    rows = [(i, " ".join(sentence(i, 60)) + (" blorgface" if i % 5 == 0 else ""), "en", "s", 1) for i in range(1, 301)]
    # A near copy, a quote from the benchmark and a made-up card number with a valid checksum.
    rows += [(401, rows[0][1] + " more", "en", "s", 1), (402, " ".join(passage), "en", "s", 1), (403, "pay 4111111111111111 now", None, None, None), (404, None, "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1, 301)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        docs.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = {i for i in range(1, 301) if i % 5}
    assert set(kept["toxicity"]) == clean | {401, 402, 403, 404}
    assert set(kept["near_duplicates"]) == clean | {402, 403, 404}
    assert set(kept["decontamination"]) == set(kept["personal_data"]) == clean | {403, 404}
    assert "4111111111111111" in kept["decontamination"][403] and "4111111111111111" not in kept["personal_data"][403]
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == clean | {403, 404}


def test_one_row_of_each_group_stays(spark, scratch_dir):
    copied, other, clean, unnamed = (" ".join(sentence(i, 40)) for i in range(4))
    rows = [(5, copied), (5, copied), (3, copied + " more"), (None, copied), (3, clean), (None, unnamed), (None, unnamed), (7, other), (None, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents")
    for source in (docs, spark.read.parquet(f"{scratch_dir}/documents")):
        kept = corpus_pipeline.drop_near_duplicates(spark, source, scratch_dir).collect()
        expected = [(3, copied + " more"), (3, clean), (None, unnamed), (7, other), (None, None), (8, None)]
        assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))

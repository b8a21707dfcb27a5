"""The corpus pipeline: stages keep the documents' columns and clean documents."""

import corpus_pipeline
from tradewind.llm.packing import assemble_sequences
from tradewind.llm.tables import documents


def test_pipeline(spark, sf0001, tmp_path):
    docs = documents(spark, sf0001)
    columns, source = docs.columns, docs
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = docs.select("doc_id").distinct().count()
        if name != "packing":
            assert docs.columns == columns
    assert left["line dedup"] == left["toxicity"]
    assert left["packing"] == left["decontamination"] >= 0.5 * source.count()
    packed = assemble_sequences(docs).selectExpr("length(ids) / 4 as n").collect()
    assert sum(r["n"] for r in packed) == docs.selectExpr("sum(length)").first()[0] and max(r["n"] for r in packed) <= 4096


def test_odd_rows_pass_every_stage(spark, sf0001, tmp_path):
    given = documents(spark, sf0001)
    text = " ".join(f"word{i}" for i in range(60)) + "."
    # Made-up rows: nulls, an empty text, equal rows, and a copy that loses its only line but stays.
    rows = [(None, None), (None, "no id"), (1, None), (2, ""), (3, text), (3, text), (4, text), (5, "a\n\na b c")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    for start, want in ((made, {None: 2, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}), (made.limit(0), {})):
        docs = given.limit(0).unionByName(start, allowMissingColumns=True)
        for name, stage in corpus_pipeline.STAGES:
            path = str(tmp_path / f"{len(want)} {name}")
            stage(spark, docs, sf0001).write.parquet(path)
            docs = spark.read.parquet(path)
        assert {r["doc_id"]: r["count"] for r in docs.groupBy("doc_id").count().collect()} == want

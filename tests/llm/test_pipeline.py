import random

from corpus_pipeline import STAGES, run


def test_stages_reject_what_they_should(spark, tmp_path):
    """A made-up corpus: 'blimf' stands for an insult, the key is invented."""
    rng = random.Random(1)
    text = lambda n=40: " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 8))) for _ in range(n))
    rows = [[i, text(), "en", "s", 0] for i in range(200)]
    for i in range(0, 60):
        rows[i][1] += " blimf"
    passage = text(15)
    rows[100][1] += " " + passage
    rows[111][1] = rows[110][1]
    rows[112][1] = rows[110][1] + " more"
    rows[120][1] += ' token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" and verlicheringanonthverlich'
    rows[121] = [121, None, None, None, None]
    rows += [[None, rows[130][1], "en", "s", 0], [None, text(), "en", "s", 0], list(rows[140])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in range(100)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(",", "").split()[::2]
        docs = spark.createDataFrame(docs.collect(), schema)
    left = docs.collect()
    gone = {*range(60), 100, 111, 112}
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == [i for i in range(200) if i not in gone]
    assert sum(r.doc_id is None for r in left) == 1
    assert next(r.text for r in left if r.doc_id == 120).count("<secret>") == 1
    packed = run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in left}

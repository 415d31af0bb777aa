"""The corpus pipeline on a small table with odd rows."""

import corpus_pipeline


def test_every_stage_decides_on_what_the_last_one_kept(spark, scratch):
    def text(k, n=80):
        return " ".join(f"w{k}x{i}" for i in range(n))

    # An invented insult marks toxic texts; the password is made up too.
    texts = {i: text(i) + (" grumblot" * 4 if i % 5 == 0 else "") for i in range(60)}
    texts |= {100: text(1), 101: text(1), 102: text(2) + " more", 103: "password = made1up2for3tests", 104: "", 105: None}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()] + [(101, text(1), "en", "src", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    docs, kept = spark.read.parquet(scratch + "/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    clean = [i for i in range(60) if i % 5]
    assert kept[0] == [*clean, 100, 101, 101, 102, 103, 104, 105]
    assert kept[1] == [i for i in clean if i != 1] + [101, 102, 103, 105]
    assert kept[2] == [i for i in clean if i != 1] + [101, 103, 105] == kept[3]
    assert docs.where("doc_id = 103").first().text == "[secret]"
    packed = corpus_pipeline.run(spark, scratch)
    assert sorted({r.doc_id for r in packed.collect()}) == kept[3]

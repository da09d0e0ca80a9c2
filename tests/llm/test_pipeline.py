import random

import corpus_pipeline

NOTICE = "All rights to this text are reserved by its authors."


def prose(seed: int, words: str, count: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join(f"{words}{rng.randrange(40)}" for _ in range(count))


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    """A made-up corpus: good prose, labelled and unlabelled junk, short texts, exact and near copies, a shared notice."""
    good = {i: prose(i, "good") for i in range(60)}
    junk = {100 + i: prose(100 + i, "junk") for i in range(60)}
    short = {200: "too short to keep", 201: None, 202: ""}
    near = {300 + i: good[i] + " changed" for i in range(10)}
    noticed = {400 + i: prose(400 + i, "good") + "\n" + NOTICE for i in range(5)}
    exact = {500: good[20]}
    texts = good | junk | short | near | noticed | exact
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(40)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        after[name] = {r.doc_id: r.text for r in docs.collect()}
    assert after["quality rules"].keys() == (good | near | noticed | exact).keys()
    assert after["line dedup"] == good | near | {500: ""} | {i: t if i == 400 else t.split("\n")[0] for i, t in noticed.items()}
    assert after["near-duplicate removal"].keys() == (good | noticed | exact).keys()

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == (good | noticed | exact).keys()
    rooms = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == rooms.get(r.sequence_id, 0)
        rooms[r.sequence_id] = r.offset + r.length
    assert max(rooms.values()) <= 2048

import random

import corpus_pipeline
from batterbox.llm import repeats, simhash


def _rows():
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    passage, copied = text(60), text(200)
    return [(1, copied), (2, copied), (3, text(40) + "é" + passage + "é" + text(40)), (4, text(50) + "ä" + passage), (5, None), (6, ""), (7, text(3)),
            (7, copied), (8, text(3000)), (None, text(30)), (9, text(9)), (9, None)]


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(*r, 0) for r in _rows() + _rows()[2:3]], "doc_id long, text string, component int")
    kept = simhash.without_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 3, 4, 5, 7, 8, None, 9]))


def test_shortened_texts_lose_the_shared_passage(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in _rows()], "doc_id long, text string, n_chars long")
    found = {(r.doc_id, r.n_chars): r.text for r in repeats.shortened(spark, docs).filter("doc_id in (3, 4, 5)").collect()}
    assert {len(t or "") for t in found.values()} == {n or 0 for _, n in found} and (5, None) in found
    assert sorted(k[0] for k in found) == [3, 4, 5] and all(len(t or "") < 600 for t in found.values())


def test_all_stages_run_one_after_the_other(spark, scratch_dir):
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in _rows()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == {1, 3, 4, 5, 7, 8, None, 9}
    assert max(r.offset + r.length for r in packed) <= 1024

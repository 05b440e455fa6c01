"""Filtering stages on rows that share an id or have none."""

import corpus_pipeline as pipeline

PLAIN = "the quick brown fox jumps over the lazy dog near the old river bank"
OTHER = "many people walk along quiet streets while music plays from open windows"


def test_one_row_of_each_text_stays(spark):
    rows = [(1, PLAIN), (1, PLAIN), (None, PLAIN), (None, OTHER), (None, OTHER), (2, PLAIN)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage, id_ in ((pipeline.without_exact_copies, 2), (pipeline.without_near_copies, 1)):
        kept = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted([(id_, PLAIN), (None, OTHER)], key=str)


def test_toxic_rows_go_whatever_their_id(spark, tmp_path):
    """The insults are made up for the test."""
    rows = [(i, f"{PLAIN} {i}" + " you snotface grumbler" * (i % 5 == 0)) for i in range(200)]
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{c}etter" for c in "abcdefgh") + " " + text) for i, text in rows]
    odd = [(1, "you snotface grumbler"), (None, "you snotface grumbler"), (None, PLAIN)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    kept = pipeline.without_toxic(spark, docs, str(tmp_path)).collect()
    assert not [r for r in kept if "snotface" in r.text]
    assert len(kept) == 161

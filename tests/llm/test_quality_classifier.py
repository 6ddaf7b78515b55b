"""Quality scores on held-out rows and on odd ones."""

from zlib import crc32

from crashlens.llm.quality_classifier import quality_scores


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert all(crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) > 0.93 * len(good)
    assert sum(r.predicted for r in bad) < 0.25 * len(bad)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (1, None, 1.0), (2, "", 1.0), (3, "a b", 1.0), (4, "x" * 200_000, 1.0), (None, "a b", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (3, None), (4, 5)], "doc_id long, quality int")
    found = quality_scores(docs, labels).collect()
    assert len(found) == 6 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert len(quality_scores(docs, labels.limit(0)).collect()) == 6
    assert quality_scores(docs.limit(0), labels).collect() == []

"""Choosing a model by cross-validation, and the daily quality of streamed predictions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from crashlens.models import selection, severity
from crashlens.plans import models, streams
from test_models import _weighted_f1


def test_identical_rows_share_a_fold_and_folds_are_even(spark, small_dir):
    rows = models.complete_feature_rows(spark, small_dir).union(models.complete_feature_rows(spark, small_dir))
    dealt = selection.with_fold(rows)
    assert dealt.groupBy(*rows.columns).agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    sizes = [r["count"] for r in dealt.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and min(sizes) > 0.7 * max(sizes)


def test_the_best_candidate_is_saved(spark, small_dir, tmp_path):
    found = {r.candidate: r for r in models.select_severity_model(spark, small_dir, str(tmp_path / "best")).collect()}
    rows = models.complete_feature_rows(spark, small_dir)
    assert set(found) == {"forest", "text", "text_l2"} and {r.n_rows for r in found.values()} == {rows.count()}
    best = max(sorted(found), key=lambda name: found[name].weighted_f1)
    assert [name for name, r in found.items() if r.chosen] == [best]
    kind = type(severity.load(str(tmp_path / "best")).stages[-1]).__name__
    assert kind == ("RandomForestClassificationModel" if best == "forest" else "LogisticRegressionModel")
    # The text model's scores follow from fits on the other folds.
    dealt, pairs = selection.with_fold(rows), []
    for fold in range(3):
        model = severity.fit_text(dealt.where(F.col("fold") != fold))
        pairs += [(r.severity, r.prediction) for r in severity.predict(model, dealt.where(F.col("fold") == fold)).collect()]
    assert abs(found["text"].accuracy - sum(a == b for a, b in pairs) / len(pairs)) < 0.03


def test_rows_with_a_broken_severity_are_left_out_of_the_fit(spark, small_dir):
    rows = models.complete_feature_rows(spark, small_dir)
    broken = rows.limit(5).withColumn("severity", F.lit(2.5)).union(rows.limit(3).withColumn("severity", F.lit(-1.0)))
    for fit in (severity.fit_forest, severity.fit_text):
        assert severity.predict(fit(rows.union(broken)), rows).count() == rows.count()


def test_scores_take_one_pass_over_the_predictions(spark):
    """Predicting is the costly part, so the rows are not predicted anew for each count."""
    once = spark.range(100).selectExpr("int(id % 3) AS severity", "int(id % 2) AS prediction")
    assert severity.class_scores(once)._jdf.queryExecution().executedPlan().toString().count("Range (") == 1
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 2), (None, 1)], "severity int, prediction int")
    (found,) = severity.class_scores(rows).collect()
    assert (found.n_labelled, found.accuracy) == (4, 0.5) and abs(found.weighted_f1 - (2 * 2 / 3 + 0.5) / 4) < 1e-12


def test_no_rows_give_no_candidate(spark, small_dir):
    rows = models.complete_feature_rows(spark, small_dir).limit(0)
    assert selection.cross_validated(rows).collect() == []


def test_daily_quality_follows_from_the_predictions(spark, small_dir, tmp_path):
    rows = models.complete_feature_rows(spark, small_dir)
    paths = {kind: severity.train(spark, kind, rows, str(tmp_path / kind), fraction=1.0).path for kind in ("forest", "text")}
    found = {(r.day, r.model): r for r in streams.stream_severity_quality(spark, small_dir, str(tmp_path / "job"), paths).collect()}
    scored = {"forest": streams.stream_score_forest(spark, small_dir, paths["forest"]), "text": streams.stream_score_text(spark, small_dir, paths["text"])}
    arrivals = spark.read.parquet(f"{small_dir}/accident_feed.parquet").select("topic_partition", "record_offset", F.to_date("arrival_time").alias("day")).distinct()
    expected = defaultdict(list)
    for name, predictions in scored.items():
        for r in predictions.join(arrivals, ["topic_partition", "record_offset"]).collect():
            expected[r.day, name].append((r.severity, r.prediction))
    assert set(found) == set(expected)
    for key, pairs in expected.items():
        labelled = [p for p in pairs if p[0] is not None]
        assert (found[key].n_scored, found[key].n_labelled) == (len(pairs), len(labelled))
        assert abs(found[key].accuracy - sum(a == b for a, b in labelled) / len(labelled)) < 1e-9
        assert abs(found[key].weighted_f1 - _weighted_f1(labelled)) < 1e-9

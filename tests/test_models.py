"""The severity models: fitted, saved, reloaded and scored; metrics by their formulas."""

from __future__ import annotations

from collections import Counter

from crashlens.models import severity
from crashlens.plans import models


def _weighted_f1(pairs):
    labels = Counter(s for s, _ in pairs)
    predicted = Counter(p for _, p in pairs)
    hits = Counter(s for s, p in pairs if s == p)
    total = 0.0
    for label, n in labels.items():
        tp = hits[label]
        precision = tp / predicted[label] if predicted[label] else 0.0
        recall = tp / n
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        total += f1 * n
    return total / len(pairs)


def test_metrics_follow_their_formulas(spark):
    pairs = [(1, 1), (2, 2), (2, 3), (3, 3), (3, 3), (4, 2), (2, 2)]
    frame = spark.createDataFrame(pairs, "severity int, prediction int")
    got = {r["metric"]: (r["value"], r["n_test"]) for r in severity.metrics(frame).collect()}
    assert got["accuracy"] == (sum(s == p for s, p in pairs) / len(pairs), len(pairs))
    assert abs(got["weighted_f1"][0] - _weighted_f1(pairs)) < 1e-12


def test_models_save_reload_and_score(spark, tmp_path):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = models.complete_feature_rows(spark, data_dir)
    for kind in (severity.FOREST, severity.TEXT):
        run = severity.train(spark, kind, rows, str(tmp_path / kind), fraction=1.0)
        held_out = run.held_out.collect()
        assert held_out and all(1 <= r["prediction"] <= 4 for r in held_out)
        reloaded = severity.predict(severity.load(run.path), rows).collect()
        again = severity.predict(run.model, rows).collect()
        assert Counter(map(tuple, reloaded)) == Counter(map(tuple, again))
        if kind == severity.FOREST:
            majority = max(Counter(r["severity"] for r in reloaded).values()) / len(reloaded)
            accuracy = sum(r["severity"] == r["prediction"] for r in reloaded) / len(reloaded)
            assert accuracy >= majority


def test_stream_scores_equal_batch_scores(spark, small_dir, tmp_path):
    from crashlens.plans import feed as feed_plans
    from crashlens.plans.streams import UNTIL_DONE, stored_feed_stream
    from crashlens.streaming.scoring import ScoringJob, score
    from crashlens.streaming.statistics import run_to_end

    rows = models.complete_feature_rows(spark, small_dir)
    for kind in (severity.FOREST, severity.TEXT):
        run = severity.train(spark, kind, rows, str(tmp_path / f"model-{kind}"), fraction=1.0)
        job = ScoringJob(spark, {"prediction": run.path}, str(tmp_path / f"scoring-{kind}"))
        run_to_end(job.start(stored_feed_stream(spark, small_dir), UNTIL_DONE))
        streamed = job.predictions().collect()
        batch = score({"prediction": run.model}, feed_plans.distinct_records(spark, small_dir)).collect()
        assert Counter(map(tuple, streamed)) == Counter(map(tuple, batch))
        keys = Counter((r["topic_partition"], r["record_offset"]) for r in streamed)
        assert not keys or max(keys.values()) == 1

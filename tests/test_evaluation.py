"""Evaluation metrics against direct Python computations on small scored tables."""

from __future__ import annotations

import math
import random

import pytest

from tarmac.operators import evaluate as ev


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    rows = [(float(rng.random() < 0.7), round(rng.choice([0.7, 0.5, 0.8, rng.random()]), 6),
             float(rng.randint(-10, 60)), rng.choice(["AA", "BB", "CC"]), rng.choice(["X", "Y"]))
            for _ in range(400)]
    rows += [(1.0, 0.7, 3.0, "AA", "X"), (0.0, 0.7, 3.0, "AA", "X")]
    return rows, spark.createDataFrame(rows, "y double, p double, dep_delay double, carrier string, "
                                             "origin string")


def test_decision_metrics(scored):
    rows, df = scored
    got = ev.decision_metrics(df, 0.7).first()
    cancel = [r for r in rows if r[1] < 0.7]
    keep = [r for r in rows if r[1] >= 0.7]
    assert got["total_cancel"] == len(cancel) and got["total_noncancel"] == len(keep)
    assert math.isclose(got["correct_cancel"], sum(r[0] == 0 for r in cancel) / len(cancel))
    assert math.isclose(got["correct_noncancel"], sum(r[0] == 1 for r in keep) / len(keep))


def test_empty_groups_score_zero(spark):
    df = spark.createDataFrame([(1.0, 0.9)], "y double, p double")
    got = ev.decision_metrics(df, 0.7).first()
    assert got["total_cancel"] == 0 and got["correct_cancel"] == 0.0


def test_classification_report(scored):
    rows, df = scored
    got = ev.classification_report(df, 0.7).first()
    pos = [r[1] for r in rows if r[0] == 1]
    neg = [r[1] for r in rows if r[0] == 0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(got["roc_auc"], auc, rel_tol=1e-12)
    tp = sum(1 for r in rows if r[0] == 1 and r[1] >= 0.7)
    fp = sum(1 for r in rows if r[0] == 0 and r[1] >= 0.7)
    fn = sum(1 for r in rows if r[0] == 1 and r[1] < 0.7)
    assert math.isclose(got["precision"], tp / (tp + fp))
    assert math.isclose(got["recall"], tp / (tp + fn))
    clip = [min(max(r[1], 1e-15), 1 - 1e-15) for r in rows]
    ll = -sum(r[0] * math.log(c) + (1 - r[0]) * math.log(1 - c) for r, c in zip(rows, clip)) / len(rows)
    assert math.isclose(got["log_loss"], ll, rel_tol=1e-9)


def test_confusion_sweep_strict_cut(scored):
    rows, df = scored
    for r in ev.confusion_sweep(df, ev.sweep_thresholds(True)).collect():
        t = r["thresh"]
        assert r["num_1_as_1"] == sum(1 for x in rows if x[0] > 0.5 and x[1] > t)
        assert r["num_0_as_0"] == sum(1 for x in rows if x[0] <= 0.5 and x[1] <= t)
        total = r["num_1_as_1"] + r["num_1_as_0"] + r["num_0_as_1"] + r["num_0_as_0"]
        assert total == len(rows)


def test_marginals_and_rmse(scored):
    rows, df = scored
    m = ev.prediction_marginals(df, 0.7).first()
    assert m["num_pred_ontime"] == sum(1 for r in rows if r[1] > 0.7)
    rmse = ev.probability_rmse(df).first()
    assert math.isclose(rmse["rmse"], math.sqrt(sum((r[0] - r[1]) ** 2 for r in rows) / len(rows)))


def test_score_by_carrier_ranks(scored):
    _, df = scored
    out = ev.score_by_carrier(df, at=3).collect()
    at3 = sorted((r["rank_at"], r["prob_ontime"], r["carrier"]) for r in out if r["dep_delay"] == 3.0)
    assert [a[0] for a in at3] == list(range(1, len(at3) + 1))
    assert all(r["rank_at"] is None for r in out if r["dep_delay"] != 3.0)
    assert [a[1] for a in at3] == sorted(a[1] for a in at3)


def test_stand_in_score_on_tables(spark, small_dir):
    from tarmac.plans.evaluation import scored_test_rows
    s = scored_test_rows(spark, small_dir)
    r = s.first()
    want = round(1 / (1 + math.exp(-(5.5 - 0.25 * r["dep_delay"] - 0.15 * r["taxi_out"]))), 6)
    assert math.isclose(r["p"], want, abs_tol=1e-12)
    assert s.where("data_split != 'TEST' or p is null").count() == 0


def test_running_sum_below_matches_brute_force(spark):
    rng = random.Random(11)
    keys = rng.sample(range(100_000), 600)
    rows = [(k / 1000.0, rng.randint(0, 5)) for k in keys] + [(None, 3)]
    df = spark.createDataFrame(rows, "p double, nn bigint")
    for ranges, per_range in ((1, None), (3, None), (256, None), (None, 50), (None, 2_000_000)):
        kw = {} if per_range is None else {"rows_per_range": per_range}
        got = {r["p"]: r["below"]
               for r in ev.running_sum_below(df, "p", "nn", "below", ranges, **kw).collect()}
        assert len(got) == len(rows)
        assert got[None] == 0
        for p, _ in rows[:-1]:
            assert got[p] == 3 + sum(n for q, n in rows[:-1] if q < p)

"""Model jobs obey their quality laws and round-trip through storage."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tarmac.operators import models as ml
from tarmac.operators import network
from tarmac.plans import modeling


def _rmse(df, label_expr):
    return df.agg(F.sqrt(F.avg(F.pow(label_expr - F.col("prob_ontime"), 2)))).first()[0]


def test_logistic_beats_constant_and_reloads(spark, mid_dir):
    model, train, evaluation = modeling.fit_logistic(spark, mid_dir)
    rate = train.agg(F.avg("label")).first()[0]
    scored = ml.predict(model, evaluation)
    y = F.when(F.col("ontime") == "ontime", 1.0).otherwise(0.0)
    const = evaluation.agg(F.sqrt(F.avg(F.pow(y - F.lit(rate), 2)))).first()[0]
    assert _rmse(scored, y) < const
    names, weights, intercept = ml.logistic_weights(model)
    assert weights[names.index("dep_delay")] < 0
    path = spark.conf.get("spark.tarmac.outputDir") + "/models/test_logistic"
    reloaded = ml.save_and_load(model, path)
    a = scored.select("prob_ontime").collect()
    b = ml.predict(PipelineModel.load(path), evaluation).select("prob_ontime").collect()
    assert all(abs(x[0] - z[0]) < 1e-9 for x, z in zip(a, b))
    assert reloaded is not None
    # The published weights reproduce the model's probabilities.
    r = scored.first()
    margin = intercept + sum(w * r[n] for n, w in zip(names, weights))
    assert abs(1 / (1 + math.exp(-margin)) - r["prob_ontime"]) < 1e-6


def test_attributions_sum_to_probability_gap(spark, small_dir):
    out = modeling.explain_predictions_job(spark, small_dir).limit(20).collect()
    for r in out:
        gap = r["prob_ontime"] - r["baseline_prob"]
        total = r["attr_dep_delay"] + r["attr_taxi_out"] + r["attr_distance"]
        assert abs(gap - total) < 1e-6


def test_response_curve_decreases(spark, small_dir):
    probs = [r["prob_ontime"] for r in modeling.response_curve_job(spark, small_dir)
             .orderBy("dep_delay").collect()]
    assert len(probs) == 71
    assert all(0 <= p <= 1 for p in probs)
    assert all(a >= b for a, b in zip(probs, probs[1:]))


def test_history_improves(spark, small_dir):
    hist = [r["loss"] for r in modeling.training_history_job(spark, small_dir).orderBy("iteration").collect()]
    assert hist[-1] <= hist[0]


def test_trials_are_seeded():
    assert ml.draw_trials(5, 13) == ml.draw_trials(5, 13)
    for t in ml.draw_trials(5, 13):
        assert 2 <= t["max_depth"] <= 10 and 0.01 <= t["learn_rate"] <= 0.5
        assert 0.5 <= t["subsample"] <= 1.0


def _auc(df, label):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector
    scored = df.select(label.alias("label"),
                       array_to_vector(F.array(1 - F.col("prob_ontime"), F.col("prob_ontime"))).alias("raw"))
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(scored)


def test_boosted_trees_close_to_logistic_auc(spark, mid_dir):
    y = F.when(F.col("ontime") == "ontime", 1.0).otherwise(0.0)
    trees = modeling.train_boosted_trees_job(spark, mid_dir)
    logistic = modeling.train_logistic_job(spark, mid_dir)
    assert _auc(trees, y) >= _auc(logistic, y) - 0.02


def test_wide_and_deep_close_to_logistic_rmse(spark, mid_dir):
    wd = modeling.train_wide_and_deep_job(spark, mid_dir)
    full = modeling.full_data(spark, mid_dir, "bound_check")
    rate = full.where(F.col("data_split") == "TRAIN").agg(F.avg("label")).first()[0]
    model, _, _ = modeling.fit_logistic(spark, mid_dir, purpose="bound_check")
    test_rows = full.where(F.col("data_split") == "TEST")
    logistic = ml.predict(model, test_rows.dropna(subset=modeling.BASE_FEATURES))
    wd_rmse = _rmse(wd, F.col("ontime"))
    assert wd_rmse <= _rmse(logistic, F.col("label")) + 0.01
    const = test_rows.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(rate), 2)))).first()[0]
    assert wd_rmse < const


def _made_up_flights(spark, codes):
    """Rows whose outcome depends on the delay and on the airport, in made-up codes."""
    draw = random.Random(3)
    rows = []
    for _ in range(1500):
        origin, delay, taxi = draw.choice(codes), draw.uniform(-10, 40), draw.uniform(5, 40)
        late = delay + (15 if origin.startswith("B") else 0) + draw.gauss(0, 6) > 18
        rows.append((origin, delay, None if draw.random() < 0.05 else taxi, 0.0 if late else 1.0))
    return spark.createDataFrame(rows, "origin string, dep_delay double, taxi_out double, label double")


def test_sampled_attributions_of_any_model(spark):
    rows = _made_up_flights(spark, ["AAA", "BBB", "CCC"]).dropna()
    trees = ml.boosted_trees_pipeline(["dep_delay", "taxi_out"], ["origin"], max_depth=3, max_iter=5).fit(rows)
    typical = {"dep_delay": 5.0, "taxi_out": 15.0, "origin": "AAA"}
    found = ml.sampled_attributions(trees, rows, typical, orders=4).collect()
    assert len(found) == rows.count()
    for r in found:
        assert abs(r.attr_dep_delay + r.attr_taxi_out + r.attr_origin - (r.prob_ontime - r.baseline_prob)) < 1e-9
    assert all(abs(r.attr_origin) < 1e-9 for r in found if r.origin == "AAA")
    assert sum(r.attr_origin for r in found if r.origin == "BBB") < -1

    # Six orders of three inputs are all there are: the sample then equals the exact values.
    numbers = rows.withColumn("size", rows.taxi_out * rows.dep_delay / 100)
    inputs = ["dep_delay", "taxi_out", "size"]
    linear = ml.logistic_pipeline(inputs).fit(numbers)
    base = {"dep_delay": 5.0, "taxi_out": 15.0, "size": 0.5}
    exact = ml.linear_attributions(numbers, *ml.logistic_weights(linear), base)
    close = ml.sampled_attributions(linear, numbers, base, orders=200)
    key = lambda r: (r.dep_delay, r.taxi_out)
    for a, b in zip(sorted(exact.collect(), key=key), sorted(close.collect(), key=key)):
        assert all(abs(a[f"attr_{n}"] - b[f"attr_{n}"]) < 0.05 for n in inputs)


def test_trees_take_one_number_for_each_input_and_tell_airports_apart(spark):
    rows = _made_up_flights(spark, ["BBB", *[f"A{k:02d}" for k in range(60)]])
    # A twentieth of the flights leave from the one airport that makes them late.
    rows = rows.withColumn("origin", F.when(F.rand(3) < 0.05, "BBB").when(F.col("origin") == "BBB", "A00").otherwise(F.col("origin")))
    rows = rows.withColumn("label", F.when(F.col("origin") == "BBB", 0.0).otherwise(1.0)).localCheckpoint()
    model = ml.boosted_trees_pipeline(["dep_delay", "taxi_out"], ["origin"], max_depth=3, max_iter=5).fit(rows)
    scored = ml.predict(model, rows)
    assert scored.first()["features"].size == 3
    assert scored.where((F.col("prob_ontime") > 0.5) != (F.col("label") == 1)).count() == 0


def test_hashed_model_scores_codes_it_never_saw(spark):
    rows = _made_up_flights(spark, ["AAA", "BBB", "CCC"]).withColumn("dest", F.lit("ZZZ"))
    model = ml.hashed_logistic_pipeline(["dep_delay", "taxi_out"], [["origin"], ["dest"], ["origin", "dest"]]).fit(rows)
    unseen = _made_up_flights(spark, ["ADX", "NEW"]).withColumn("dest", F.when(F.col("origin") == "NEW", "QQQ"))
    scored = ml.predict(model, unseen)
    error, constant = scored.agg(F.avg(F.pow(F.col("label") - F.col("prob_ontime"), 2)), F.var_pop("label")).first()
    assert scored.count() == 1500 and error < 0.6 * constant
    means = {r[0]: r[1] for r in ml.predict(model, rows).groupBy("origin").agg(F.avg("prob_ontime")).collect()}
    assert means["BBB"] < means["AAA"] - 0.2


def test_network_gradient_is_that_of_the_log_loss():
    layers, draw = [3, 4, 2], np.random.default_rng(1)
    x, y, weights = draw.normal(size=(20, 3)), draw.integers(0, 2, 20), network.start_weights([3, 4, 2], 5)

    def loss(w):
        hidden = 1 / (1 + np.exp(-(x @ w[:12].reshape(3, 4) + w[12:16])))
        out = np.exp(hidden @ w[16:24].reshape(4, 2) + w[24:])
        return -np.log(out[np.arange(20), y] / out.sum(axis=1)).mean()

    slope = [(loss(weights + d) - loss(weights - d)) / 2e-5 for d in 1e-5 * np.eye(len(weights))]
    assert np.allclose(network.gradient(weights, layers, x, y), slope, atol=1e-7)


def test_wide_and_deep_learns_in_few_passes_and_from_distinct_cells(spark):
    rows = _made_up_flights(spark, ["AAA", "BBB", "CCC"]).localCheckpoint()
    held = rows.where(F.pmod(F.xxhash64("dep_delay"), F.lit(4)) == 0)
    train = rows.subtract(held)
    model = ml.wide_and_deep(train, held, ["origin"], ["dep_delay", "taxi_out"], passes=5)
    # The linear part's intercept and weights give each airport its share of flights on time.
    linear = next(s for s in model.stages if s.hasParam("weightCol") and s.isSet("weightCol"))
    assert linear.getWeightCol() == "w_rows"
    by_airport = model.transform(train).groupBy("origin").agg(F.avg("label"), F.avg(ml.vector_to_array("w_prob")[1]))
    assert all(abs(share - guess) < 0.01 for _, share, guess in by_airport.collect())
    assert ml.log_loss(ml.predict(model, held)) < 0.4
    deep = ml.on_time_probability(model.transform(held), "d_prob")
    rate = held.agg(F.avg("label")).first()[0]
    assert ml.log_loss(deep) < 0.8 * -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))


def test_tuning_makes_the_inputs_of_its_trials_once(spark, small_dir, monkeypatch):
    fitted, fit = [], ml.StringIndexer._fit
    monkeypatch.setattr(ml.StringIndexer, "_fit", lambda self, rows: fitted.append(1) or fit(self, rows))
    monkeypatch.setattr(modeling, "FULL_ROUNDS", 3)
    trials = modeling.tune_boosted_trees_job(spark, small_dir, trials=3).collect()
    assert [t.trial for t in trials] == [1, 2, 3]
    assert [t.eval_loss for t in trials if t.is_best] == [min(t.eval_loss for t in trials)]
    # Once for the search, once for the best setting on all rows.
    assert len(fitted) == 2

"""Model jobs: fit, save, reload, score and inspect on-time arrival models.

Training inputs are written once as a table and read back before fitting,
so the many passes of an optimiser read stored rows instead of recomputing
the time correction, and a lost executor only re-reads files.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import md5_bucket
from tarmac.operators import features as fx
from tarmac.operators import models as ml
from tarmac.operators.clean import normal_operations
from tarmac.operators.evaluate import compare_decisions, decision_metrics, input_drift
from tarmac.operators.splits import holdout_flag, join_train_days, time_split
from tarmac.operators.stats import band_threshold
from tarmac.plans.exploration import bayes_thresholds_job
from tarmac.plans.inputs import flights, utc_flights
from tarmac.plans.training import (basic_examples_job, full_examples_frame, window_examples_job,
                                   window_stats_frame)
from tarmac.session import table_path
from tarmac.sources.export import write_splits
from tarmac.sources.tables import path_exists, read_input, replace_table

BASE_FEATURES = ["dep_delay", "taxi_out", "distance"]
# Boosting rounds of every tuning trial, of the refitted best setting and of the candidate model.
FULL_ROUNDS = 40
DENSE_FEATURES = ["dep_delay", "taxi_out", "distance", "dep_airport_lat", "dep_airport_lon",
                  "arr_airport_lat", "arr_airport_lon"]
WIDE_FEATURES = ["hour_bucket_text", "is_weekday_text", "carrier", "dep_cell", "arr_cell", "route"]

# Numeric and text inputs of the models that score take-off events.
EVENT_NUMERIC = ["dep_delay", "taxi_out", "distance", "dep_hour", "is_weekday", "dep_airport_lat",
                 "dep_airport_lon", "arr_airport_lat", "arr_airport_lon", "avg_dep_delay", "avg_taxi_out"]
EVENT_TEXT = ["carrier", "origin", "dest"]


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return table_path(spark, f"models/{name}", data_dir)


def _stored(df: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replace_table(df, spark, f"model_inputs/{name}", data_dir)


def _logistic_data(spark: SparkSession, data_dir: str, airports: bool, purpose: str):
    ex = ml.label_column(basic_examples_job(spark, data_dir, airports))
    ex = ex.dropna(subset=BASE_FEATURES + (["origin", "dest"] if airports else []))
    ex = _stored(ex, spark, data_dir, f"{purpose}_{'airports' if airports else 'plain'}")
    return ex.where(~F.col("is_eval_day")), ex.where(F.col("is_eval_day"))


def fit_logistic(spark: SparkSession, data_dir: str, airports: bool = False,
                 purpose: str = "logistic"):
    """Fit the logistic model on training days; returns (model, train rows, evaluation rows).

    ``purpose`` names the stored input table, so jobs never overwrite a
    table that another job's lazy result still reads.
    """
    train, evaluation = _logistic_data(spark, data_dir, airports, purpose)
    cats = ["origin", "dest"] if airports else []
    model = ml.logistic_pipeline(BASE_FEATURES, cats).fit(train)
    return model, train, evaluation


def train_logistic_job(spark: SparkSession, data_dir: str, airports: bool = False) -> DataFrame:
    """Logistic regression of on-time arrival; saved, reloaded, and scored on evaluation days."""
    model, _, evaluation = fit_logistic(spark, data_dir, airports)
    name = "logistic_airports" if airports else "logistic"
    reloaded = ml.save_and_load(model, _model_path(spark, data_dir, name))
    return ml.predict(reloaded, evaluation).select(
        "dep_delay", "taxi_out", "distance", "origin", "dest", "ontime", "prob_ontime")


def compare_decision_methods_job(spark: SparkSession, data_dir: str, bands: DataFrame | None = None) -> DataFrame:
    """Which way to decide on cancelling serves best on held-out flights: a fixed delay, a limit per
    distance band, or the logistic model's probability?"""
    held = normal_operations(join_train_days(flights(spark, data_dir), train=False)).dropna(
        subset=[*BASE_FEATURES, "arr_delay"]).select(*BASE_FEATURES, "arr_delay")
    model, _, _ = fit_logistic(spark, data_dir, purpose="decisions")
    judged = ml.predict(model, band_threshold(held, bayes_thresholds_job(spark, data_dir) if bands is None else bands))
    return compare_decisions(judged, {
        "rule": F.col("dep_delay") >= 16,
        "bands": F.coalesce(F.col("dep_delay") >= F.col("delay_thresh"), F.lit(False)),
        "model": ~F.col("keep_meeting")})


def model_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's weight per feature and its intercept (log-odds of on time)."""
    model, _, _ = fit_logistic(spark, data_dir, False, "weights")
    names, weights, intercept = ml.logistic_weights(model)
    rows = list(zip(names, weights)) + [("__intercept__", intercept)]
    return spark.createDataFrame(rows, "feature string, weight double")


def training_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training log loss after each optimiser iteration of the logistic model."""
    model, _, _ = fit_logistic(spark, data_dir, False, "history")
    hist = ml.training_history(model)
    return spark.createDataFrame([(i, v) for i, v in enumerate(hist)], "iteration bigint, loss double")


def _lower_median(df: DataFrame, col: str) -> float:
    return float(df.agg(F.expr(f"percentile_disc(0.5) within group (order by {col})")).first()[0])


def response_curve_job(spark: SparkSession, data_dir: str, taxi_out: float | None = None,
                       distance: float | None = None, lo: int = -10, hi: int = 60) -> DataFrame:
    """Predicted on-time probability as departure delay varies, other inputs fixed at
    their training medians."""
    model, train, _ = fit_logistic(spark, data_dir, False, "response")
    taxi = _lower_median(train, "taxi_out") if taxi_out is None else taxi_out
    dist = _lower_median(train, "distance") if distance is None else distance
    grid = spark.range(lo, hi + 1).select(F.col("id").cast("double").alias("dep_delay"),
                                          F.lit(float(taxi)).alias("taxi_out"),
                                          F.lit(float(dist)).alias("distance"))
    return ml.predict(model, grid).select("dep_delay", "taxi_out", "distance", "prob_ontime")


def explain_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row attributions of the on-time probability relative to the training medians.

    The attributions of a row sum to the gap between its probability and the
    baseline's. With three features they are exact, not sampled.
    """
    model, train, evaluation = fit_logistic(spark, data_dir, False, "explain")
    names, weights, intercept = ml.logistic_weights(model)
    baseline = {n: _lower_median(train, n) for n in names}
    out = ml.linear_attributions(evaluation, names, weights, intercept, baseline)
    return out.select(*names, "ontime", "prob_ontime", "baseline_prob", *[f"attr_{n}" for n in names])


def explain_boosted_trees_job(spark: SparkSession, data_dir: str, orders: int = 8) -> DataFrame:
    """What moves the boosted trees' on-time probability of each evaluation flight away from
    that of a typical flight: median numbers between the most common airports."""
    inputs = BASE_FEATURES + ["origin", "dest"]
    ex = ml.label_column(basic_examples_job(spark, data_dir, airports=True))
    ex = _stored(ex, spark, data_dir, "explain_trees")
    train = ex.where(~F.col("is_eval_day"))
    model = ml.boosted_trees_pipeline(BASE_FEATURES, ["origin", "dest"]).fit(train)
    typical = train.agg(*[F.median(c).alias(c) for c in BASE_FEATURES],
                        *[F.mode(c, True).alias(c) for c in ("origin", "dest")]).first().asDict()
    rows = ex.where("is_eval_day").select(*inputs, "ontime")
    return ml.sampled_attributions(model, rows, typical, orders)


def score_unseen_airports_job(spark: SparkSession, data_dir: str, percent: int = 20) -> DataFrame:
    """How a model does at airports it never saw, beside those it knows.

    A hash of the code makes some airports new. The model is fitted without their
    flights, and takes airports and routes as hashed inputs, which accept any code.
    """
    ex = full_examples_frame(spark, data_dir).withColumn("label", F.col("ontime"))
    new = [F.coalesce(md5_bucket(c, 100) < percent, F.lit(False)) for c in ("origin", "dest")]
    ex = ex.withColumn("airports", F.when(new[0] | new[1], "new").otherwise("known"))
    ex = _stored(ex.withColumns({c: F.col(c).cast("double") for c in ("dep_hour", "is_weekday")}), spark, data_dir, "unseen_airports")
    train = ex.where("data_split = 'TRAIN' and airports = 'known'")
    pipeline = ml.hashed_logistic_pipeline(DENSE_FEATURES + ["dep_hour", "is_weekday"], [["origin"], ["dest"], ["carrier"], ["origin", "dest"]])
    model = ml.save_and_load(pipeline.fit(train), _model_path(spark, data_dir, "unseen_airports"))
    base = train.agg(F.avg("ontime")).first()[0]
    scored = ml.predict(model, ex.where("data_split = 'TEST'")).select(*ex.drop("label").columns, "prob_ontime")
    scored = replace_table(scored, spark, "unseen_airports_scored", data_dir)
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("ontime") - guess, 2)))
    return scored.groupBy("airports").agg(
        F.count("*").alias("num_flights"), F.avg("ontime").alias("frac_ontime"),
        error(F.col("prob_ontime")).alias("rmse"), error(F.lit(base)).alias("base_rmse"))


def event_rows(spark: SparkSession, data_dir: str, purpose: str, split: F.Column | None = None) -> DataFrame:
    """The windowed training set with labels and dates, stored under a per-job name."""
    ex = fx.event_examples(window_stats_frame(spark, data_dir), split=split, extra=("fl_date",))
    ex = ml.label_column(ex.withColumn("dep_hour", F.col("dep_hour").cast("double")), "ontime", 1.0)
    return _stored(ex, spark, data_dir, purpose)


def fit_event_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit the model of take-off events on the TRAIN rows of the windowed training set, and save it."""
    train = event_rows(spark, data_dir, "event_examples").where(F.col("data_split") == "TRAIN")
    model = ml.logistic_pipeline(EVENT_NUMERIC, EVENT_TEXT, impute=True, penalty=0.01).fit(train)
    return ml.save_and_load(model, _model_path(spark, data_dir, "events"))


def event_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model of take-off events, fitted first if there is none.

    Call ``fit_event_model`` to replace it when flights were added.
    """
    path = _model_path(spark, data_dir, "events")
    return PipelineModel.load(path) if path_exists(spark, path) else fit_event_model(spark, data_dir)


def train_on_past_years_job(spark: SparkSession, data_dir: str, test_from: str = "2019-01-01",
                            train: int = 95) -> DataFrame:
    """Does a model of past years hold up later? Flights from ``test_from`` on, scored by a model
    that was fitted to earlier ones.

    The time-split training set is written as CSV, the model and the scored rows are saved.
    """
    ex = event_rows(spark, data_dir, "past_years", time_split(test_from, train))
    write_splits(ex.drop("label"), table_path(spark, "past_years_examples", data_dir), spark=spark)
    model = ml.logistic_pipeline(EVENT_NUMERIC, EVENT_TEXT, impute=True, penalty=0.01).fit(ex.where("data_split = 'TRAIN'"))
    model = ml.save_and_load(model, _model_path(spark, data_dir, "past_years"))
    scored = ml.predict(model, ex.where("data_split = 'TEST'")).withColumn(
        "dep_hour", F.col("dep_hour").cast("bigint"))
    return replace_table(scored.select(
        "fl_date", "ontime", "dep_delay", "taxi_out", "distance", "origin", "dest", "dep_hour", "is_weekday",
        "carrier", *fx.COORDS, "avg_dep_delay", "avg_taxi_out", "prob_ontime"), spark, "past_years_scored", data_dir)


def train_boosted_trees_job(spark: SparkSession, data_dir: str, windows: bool = True,
                            max_depth: int = 6) -> DataFrame:
    """Gradient-boosted trees on window features (or basic features with airports), scored
    on evaluation days and saved."""
    if windows:
        ex = window_examples_job(spark, data_dir)
        numeric = BASE_FEATURES + ["avg_dep_delay", "avg_taxi_out"]
    else:
        ex = basic_examples_job(spark, data_dir, airports=True)
        numeric = BASE_FEATURES
    ex = _stored(ml.label_column(ex), spark, data_dir, "trees_windows" if windows else "trees_basic")
    train = ex.where(~F.col("is_eval_day"))
    cats = ["origin", "dest"]
    pipe = ml.boosted_trees_pipeline(numeric, cats, max_depth=max_depth)
    model = ml.save_and_load(pipe.fit(train), _model_path(spark, data_dir, "boosted_trees"))
    return ml.predict(model, ex.where(F.col("is_eval_day"))).select("ontime", "prob_ontime")


def tune_boosted_trees_job(spark: SparkSession, data_dir: str, trials: int = 5,
                           seed: int = 13) -> DataFrame:
    """Seeded random search over boosted-tree settings; trials listed with validation loss,
    the best refitted on all rows and saved."""
    ex = ml.label_column(basic_examples_job(spark, data_dir, airports=True))
    ex = _stored(ex, spark, data_dir, "tuning")
    train, valid = ex.where(~F.col("is_eval_day")), ex.where(F.col("is_eval_day"))
    cats = ["origin", "dest"]
    # All trials take the same inputs: they are made once and kept.
    inputs = Pipeline(stages=ml.boosted_trees_pipeline(BASE_FEATURES, cats).getStages()[:-1]).fit(train)
    train, valid = (inputs.transform(part).select("features", "label").persist() for part in (train, valid))
    rows = []
    for t in ml.draw_trials(trials, seed):
        trees = ml.boosted_trees_pipeline(BASE_FEATURES, cats, max_depth=t["max_depth"],
                                          max_iter=FULL_ROUNDS, step_size=t["learn_rate"],
                                          subsample=t["subsample"], seed=seed).getStages()[-1]
        loss = ml.log_loss(ml.predict(trees.fit(train), valid))
        rows.append((t["trial"], t["max_depth"], t["learn_rate"], t["subsample"], loss))
    train.unpersist()
    valid.unpersist()
    best = min(rows, key=lambda r: (r[4], r[0]))
    final = ml.boosted_trees_pipeline(BASE_FEATURES, cats, max_depth=best[1], max_iter=FULL_ROUNDS,
                                      step_size=best[2], subsample=best[3], seed=seed)
    ml.save_and_load(final.fit(ex), _model_path(spark, data_dir, "boosted_trees_tuned"))
    out = [(r[0], r[1], r[2], r[3], r[4], r[0] == best[0]) for r in rows]
    return spark.createDataFrame(
        out, "trial bigint, max_depth bigint, learn_rate double, subsample double, "
             "eval_loss double, is_best boolean")


def wide_inputs(df: DataFrame) -> DataFrame:
    """Categorical cells of the wide part: hour bucket, weekday flag, carrier, location cells."""
    cells = fx.route_cells(df, 5)
    return cells.withColumns({"hour_bucket_text": F.col("hour_bucket").cast("string"),
                              "is_weekday_text": F.col("is_weekday").cast("int").cast("string")})


def full_data(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    """Labelled full feature table with wide cells, stored under a per-job name."""
    ex = ml.label_column(full_examples_frame(spark, data_dir), "ontime", positive=1.0)
    return _stored(wide_inputs(ex), spark, data_dir, f"full_{purpose}")


def fit_wide_and_deep(spark: SparkSession, data_dir: str,
                      purpose: str = "wide_and_deep") -> tuple[PipelineModel, DataFrame]:
    ex = full_data(spark, data_dir, purpose)
    model = ml.wide_and_deep(ex.where(F.col("data_split") == "TRAIN"),
                             ex.where(F.col("data_split") == "VALIDATE"),
                             WIDE_FEATURES, DENSE_FEATURES)
    return model, ex


def train_wide_and_deep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear part on crossed cells stacked with a network on dense inputs; TEST rows scored."""
    model, ex = fit_wide_and_deep(spark, data_dir)
    model = ml.save_and_load(model, _model_path(spark, data_dir, "wide_and_deep"))
    return ml.predict(model, ex.where(F.col("data_split") == "TEST")).select("ontime", "prob_ontime")


def request_features(requests: DataFrame) -> DataFrame:
    """Online requests shaped like the full feature table (origin trimmed and upper-cased)."""
    return wide_inputs(requests.withColumn("origin", F.upper(F.trim(F.col("origin")))))


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score prediction requests with the saved wide-and-deep model at 0.7.

    The model saved for these tables is used when present; otherwise it is
    fitted and saved first.
    """
    path = _model_path(spark, data_dir, "wide_and_deep")
    if path_exists(spark, path):
        model = PipelineModel.load(path)
    else:
        model, _ = fit_wide_and_deep(spark, data_dir, "requests")
        model = ml.save_and_load(model, path)
    req = request_features(read_input(spark, data_dir, "prediction_requests"))
    return ml.predict(model, req).select("request_id", "prob_ontime", "keep_meeting")


def request_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are prediction requests still like the training data? One row per model input, written as a table."""
    requests = read_input(spark, data_dir, "prediction_requests").withColumn("origin", F.upper(F.trim("origin")))
    train = full_examples_frame(spark, data_dir).where("data_split = 'TRAIN'")
    drift = input_drift(train, requests, [*DENSE_FEATURES, "dep_hour", "is_weekday"], ["origin", "dest", "carrier"])
    return replace_table(drift, spark, "request_drift", data_dir)


# Preprocessing stored inside the model: UTC calendar features, hour bucket and crosses.
CALENDAR_TRANSFORM = """
SELECT *,
  CASE WHEN dow BETWEEN 2 AND 6 THEN 'weekday' WHEN dow IS NOT NULL THEN 'weekend' END AS day_type,
  concat(hour_bucket, '_', CASE WHEN dow BETWEEN 2 AND 6 THEN 'weekday' WHEN dow IS NOT NULL THEN 'weekend' END) AS hour_day,
  concat(hour_bucket, '_', origin) AS hour_origin,
  concat(CASE WHEN dow BETWEEN 2 AND 6 THEN 'weekday' WHEN dow IS NOT NULL THEN 'weekend' END, '_', origin) AS day_origin
FROM (
  SELECT *, hour(dep_time) AS dep_hour, dayofweek(dep_time) AS dow,
    cast((CASE WHEN hour(dep_time) IS NULL THEN NULL ELSE
      (CASE WHEN hour(dep_time) >= 0 THEN 1 ELSE 0 END) + (CASE WHEN hour(dep_time) >= 4 THEN 1 ELSE 0 END)
      + (CASE WHEN hour(dep_time) >= 8 THEN 1 ELSE 0 END) + (CASE WHEN hour(dep_time) >= 12 THEN 1 ELSE 0 END)
      + (CASE WHEN hour(dep_time) >= 16 THEN 1 ELSE 0 END) + (CASE WHEN hour(dep_time) >= 20 THEN 1 ELSE 0 END)
    END) AS string) AS hour_bucket
  FROM __THIS__)
"""


def train_with_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model whose stored preprocessing derives calendar features and crosses from
    raw columns; evaluation rows are scored by the reloaded model."""
    tz = join_train_days(normal_operations(utc_flights(spark, data_dir)))
    raw = tz.select("dep_time", "dep_delay", "taxi_out", "distance", "origin", "dest",
                    fx.ontime_text().alias("ontime"), "is_train_day")
    raw = _stored(ml.label_column(raw), spark, data_dir, "with_transform")
    pipe = ml.logistic_pipeline(BASE_FEATURES, ["hour_bucket", "day_type", "hour_day",
                                                "hour_origin", "day_origin"], impute=True)
    pipe.setStages([SQLTransformer(statement=CALENDAR_TRANSFORM)] + pipe.getStages())
    model = pipe.fit(raw.where(F.col("is_train_day")))
    reloaded = ml.save_and_load(model, _model_path(spark, data_dir, "with_transform"))
    return ml.predict(reloaded, raw.where(~F.col("is_train_day"))).select("ontime", "prob_ontime")


def select_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic, boosted-tree and wide-and-deep candidates compared by validation log loss;
    the best one scores the TEST rows, which are written as a table."""
    ex = full_data(spark, data_dir, "select")
    train = ex.where(F.col("data_split") == "TRAIN")
    valid = ex.where(F.col("data_split") == "VALIDATE")
    test = ex.where(F.col("data_split") == "TEST")
    cats = ["carrier", "origin", "dest"]
    # The network needs rows to stop by; VALIDATE must stay unseen by every candidate.
    stop = F.pmod(F.xxhash64(*DENSE_FEATURES, "origin", "dest", "dep_hour"), F.lit(5)) == 0
    candidates = {
        "logistic": ml.logistic_pipeline(DENSE_FEATURES + ["dep_hour", "is_weekday"], cats,
                                         impute=True).fit(train),
        "boosted_trees": ml.boosted_trees_pipeline(
            DENSE_FEATURES + ["dep_hour", "is_weekday"], cats, max_iter=FULL_ROUNDS).fit(train),
        "wide_and_deep": ml.wide_and_deep(train.where(~stop), train.where(stop), WIDE_FEATURES, DENSE_FEATURES),
    }
    losses = {k: ml.log_loss(ml.predict(m, valid)) for k, m in candidates.items()}
    best = min(losses, key=lambda k: (losses[k], k))
    scored = ml.predict(candidates[best], test)
    table = scored.select(*[c for c in full_examples_frame(spark, data_dir).columns],
                          F.struct(F.array(F.col("prob_ontime"), 1 - F.col("prob_ontime"))
                                   .alias("scores")).alias("predicted_ontime"))
    replace_table(table, spark, "scored_test_rows", data_dir)
    return spark.createDataFrame([(k, v, k == best) for k, v in losses.items()],
                                 "family string, eval_loss double, selected boolean")


def compare_feature_sets_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The same logistic model on four feature variants, scored on one holdout of training days."""
    tz = join_train_days(normal_operations(utc_flights(spark, data_dir)), train=True)
    tz = tz.where(F.col("dep_delay").isNotNull() & F.col("distance").isNotNull()
                  & F.col("taxi_out").isNotNull() & F.col("dep_time").isNotNull())
    rows = fx.daypart(tz)
    scaled = rows.withColumns({
        "dep_delay_s": fx.clip_unit(F.col("dep_delay") / 30.0),
        "distance_s": fx.clip_unit(F.col("distance") / 1000.0 - 1.0),
        "taxi_out_s": fx.clip_unit(F.col("taxi_out") / 10.0 - 1.0)})
    data = ml.label_column(scaled.withColumn("ontime", fx.ontime_text()))
    data = data.withColumn("holdout", holdout_flag("fl_date"))
    data = _stored(data.select(*BASE_FEATURES, "dep_delay_s", "distance_s", "taxi_out_s", "night",
                               "morning", "midday", "origin", "label", "holdout"),
                   spark, data_dir, "feature_sets")
    fit_rows, eval_rows = data.where(~F.col("holdout")), data.where(F.col("holdout"))
    variants = {
        "base": (BASE_FEATURES, []),
        "scaled": (["dep_delay_s", "distance_s", "taxi_out_s"], []),
        "with_time": (BASE_FEATURES + ["night", "morning", "midday"], []),
        "with_origin": (BASE_FEATURES, ["origin"]),
    }
    out = None
    for name, (num, cats) in variants.items():
        model = ml.logistic_pipeline(num, cats).fit(fit_rows)
        scored = ml.predict(model, eval_rows).withColumn("y", F.col("label")) \
            .withColumn("p", F.col("prob_ontime"))
        stats = scored.agg(F.count(F.lit(1)).alias("num_eval"),
                           F.sqrt(F.avg(F.pow(F.col("y") - F.col("p"), 2))).alias("rmse"))
        dm = decision_metrics(scored, threshold).first()
        st = stats.first()
        part = spark.createDataFrame(
            [(name, int(st["num_eval"]), st["rmse"], dm["total_cancel"], dm["correct_cancel"],
              dm["total_noncancel"], dm["correct_noncancel"])],
            "variant string, num_eval bigint, rmse double, total_cancel bigint, "
            "correct_cancel double, total_noncancel bigint, correct_noncancel double")
        out = part if out is None else out.unionByName(part)
    return out

"""On-time arrival models on MLlib.

Every model is a ``PipelineModel`` whose stages hold their own
preprocessing (category indexes, imputed means, scalers), so the same saved
object scores batch rows, streams and requests.  Training and scoring run in
the executors; only fitted parameters reach the driver.
"""

from __future__ import annotations

import math
import random
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import (FeatureHasher, Imputer, OneHotEncoder, SQLTransformer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.network import shares, start_weights, train_pass

EPS = 1e-15


def label_column(df: DataFrame, col: str = "ontime", positive="ontime") -> DataFrame:
    """Add ``label`` = 1.0 when ``col`` equals the positive value (text or number)."""
    c = F.col(col)
    lab = (c == F.lit(positive)) if isinstance(positive, str) else (c > 0.5)
    return df.withColumn("label", F.when(lab, 1.0).otherwise(0.0))


def on_time_probability(df: DataFrame, prob_col: str = "probability",
                        out: str = "prob_ontime") -> DataFrame:
    """The positive-class probability as a plain double column."""
    return df.withColumn(out, vector_to_array(F.col(prob_col))[1])


def _categorical_stages(cols: list[str], one_hot: bool = True, prefix: str = "") -> tuple[list, list[str]]:
    """Index (and optionally one-hot encode) text columns in one pass each; unseen and
    NULL values share one extra slot."""
    if not cols:
        return [], []
    idx = [f"{prefix}{c}_idx" for c in cols]
    stages = [StringIndexer(inputCols=list(cols), outputCols=idx, handleInvalid="keep",
                            stringOrderType="frequencyDesc")]
    if not one_hot:
        return stages, idx
    vec = [f"{prefix}{c}_vec" for c in cols]
    stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True))
    return stages, vec


def _imputed(cols: list[str], prefix: str = "") -> tuple[list, list[str]]:
    outs = [f"{prefix}{c}_imp" for c in cols]
    if not cols:
        return [], []
    return [Imputer(inputCols=cols, outputCols=outs, strategy="mean")], outs


def logistic_pipeline(numeric: list[str], categorical: list[str] = (), impute: bool = False,
                      max_iter: int = 100, penalty: float = 0.0) -> Pipeline:
    """Binary logistic regression with intercept; text features one-hot encoded.

    ``penalty`` holds back the weights of rare categories.
    """
    stages, cat_out = _categorical_stages(list(categorical))
    num_stages, num_out = _imputed(list(numeric)) if impute else ([], list(numeric))
    stages += num_stages
    stages.append(VectorAssembler(inputCols=num_out + cat_out, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty,
                                     elasticNetParam=0.0, maxIter=max_iter, fitIntercept=True,
                                     family="binomial"))
    return Pipeline(stages=stages)


def hashed_logistic_pipeline(numeric: list[str], codes: list[list[str]], buckets: int = 1000,
                             penalty: float = 0.01) -> Pipeline:
    """Logistic regression on imputed numbers and hashed text, without a learned vocabulary.

    Each entry of ``codes`` is a group of text columns whose joined text falls into one
    of ``buckets`` by its MD5 hash, so codes that the training rows lack are accepted
    too. A null in a group gives no bucket.
    """
    names = ["_".join(group) + "_bucket" for group in codes]
    columns = [f"conv(substr(md5(concat_ws('-', {', '.join(group)})), 1, 8), 16, 10) % {buckets}" for group in codes]
    known = [" and ".join(f"{c} is not null" for c in group) for group in codes]
    select = ", ".join(f"if({k}, cast(cast({c} as int) as string), null) as {n}" for k, c, n in zip(known, columns, names))
    stages, inputs = _imputed(list(numeric))
    hasher = FeatureHasher(inputCols=names, outputCol="hashed", numFeatures=16 * buckets)
    return Pipeline(stages=[
        SQLTransformer(statement=f"select *, {select} from __THIS__"), hasher, *stages,
        VectorAssembler(inputCols=[*inputs, "hashed"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty, maxIter=50)])


def boosted_trees_pipeline(numeric: list[str], categorical: list[str] = (), max_depth: int = 6,
                           max_bins: int = 512, max_iter: int = 40, step_size: float = 0.1,
                           subsample: float = 1.0, seed: int = 13,
                           validation_col: str | None = None) -> Pipeline:
    """Gradient-boosted trees; text features numbered by frequency, missing numbers imputed.

    Each text column is one number, so a stored row and a pass over it stay small
    however many airports there are. With up to ``max_bins`` airports, two splits set
    any single one apart. The numbers are made without the labels: ordering hundreds of
    categories by their label rate instead overfits small ones.
    """
    stages, codes = _categorical_stages(list(categorical), one_hot=False)
    # The imputer also gives the codes as plain numbers; trees would order marked categories by label rate.
    num_stages, inputs = _imputed([*numeric, *codes])
    stages += num_stages
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                        maxBins=max_bins, maxIter=max_iter, stepSize=step_size,
                        subsamplingRate=subsample, seed=seed)
    if validation_col:
        gbt = gbt.setValidationIndicatorCol(validation_col)
    stages.append(gbt)
    return Pipeline(stages=stages)


def category_bins(df: DataFrame, cols: list[str], floor: int = 32) -> int:
    """Bins needed so every category of the given columns gets its own tree split value."""
    if not cols:
        return floor
    row = df.agg(*[F.countDistinct(c).alias(c) for c in cols]).first()
    return max([floor] + [int(row[c]) + 2 for c in cols])


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    return pipeline.fit(train)


def save_and_load(model: PipelineModel, path: str) -> PipelineModel:
    """Persist a fitted pipeline (replacing an earlier one) and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame, threshold: float = 0.7,
            prob_col: str = "probability") -> DataFrame:
    """Scores with ``prob_ontime`` and the keep-the-meeting decision ``prob_ontime >= threshold``."""
    out = on_time_probability(model.transform(df), prob_col)
    return out.withColumn("keep_meeting", F.col("prob_ontime") >= F.lit(threshold))


def log_loss(scored: DataFrame, label: str = "label", prob: str = "prob_ontime") -> float:
    """Mean log loss of probabilities against 0/1 labels (one aggregate)."""
    p = F.least(F.greatest(F.col(prob), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label)
    row = scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()
    return float(row[0]) if row and row[0] is not None else float("nan")


def logistic_weights(model: PipelineModel) -> tuple[list[str], list[float], float]:
    """Feature names (from the assembled vector's metadata), weights and intercept."""
    lr = model.stages[-1]
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][-1]
    names = list(assembler.getInputCols())
    return names, [float(w) for w in lr.coefficients.toArray()], float(lr.intercept)


def training_history(model: PipelineModel) -> list[float]:
    """Objective value per optimiser iteration of the final logistic stage."""
    return [float(v) for v in model.stages[-1].summary.objectiveHistory]


# Search ranges of the boosted-tree tuning: depth, learning rate, row subsample.
DEPTH_RANGE = (2, 10)
RATE_RANGE = (0.01, 0.5)
SUBSAMPLE_RANGE = (0.5, 1.0)


def draw_trials(trials: int = 5, seed: int = 13) -> list[dict]:
    """Seeded random settings for boosted trees (the same seed gives the same trials)."""
    rng = random.Random(seed)
    out = []
    for t in range(1, trials + 1):
        out.append({"trial": t, "max_depth": rng.randint(*DEPTH_RANGE),
                    "learn_rate": rng.uniform(*RATE_RANGE),
                    "subsample": rng.uniform(*SUBSAMPLE_RANGE)})
    return out


# Most optimiser iterations of the linear part on sparse cells.
WIDE_ROUNDS = 100

# Most passes of the network over the training rows. It stops before when two passes in a
# row lower the validation log loss by less than this share.
NETWORK_PASSES, LEAST_GAIN = 100, 1e-3


def _fit_network(train: DataFrame, validate: DataFrame, layers: list[int], passes: int, seed: int):
    """The network on ``d_features`` after the pass with the lowest validation log loss."""
    network = MultilayerPerceptronClassifier(
        featuresCol="d_features", labelCol="label", layers=layers, maxIter=0, seed=seed,
        probabilityCol="d_prob", rawPredictionCol="d_raw", predictionCol="d_pred")
    # Without iterations, fitting to any row makes a model of the weights given.
    any_row = train.sparkSession.range(1).select(
        array_to_vector(F.array(*[F.lit(0.0)] * layers[0])).alias("d_features"), F.lit(0.0).alias("label"))
    weights, rows = start_weights(layers, seed), shares(train, "d_features", "label", layers[0])
    checked = validate.select("d_features", "label").persist()
    best, idle = None, 0
    for k in range(passes):
        weights = train_pass(rows, weights, layers, 0.004 / (1 + k / 2), seed + k)
        net = network.setInitialWeights(DenseVector(weights)).fit(any_row)
        loss = log_loss(on_time_probability(net.transform(checked), "d_prob"))
        idle = 0 if best is None or loss < best[0] * (1 - LEAST_GAIN) else idle + 1
        if best is None or loss < best[0]:
            best = (loss, net)
        if idle == 2:
            break
    rows.unpersist()
    checked.unpersist()
    return best[1]


def wide_and_deep(train: DataFrame, validate: DataFrame, wide: list[str], deep: list[str],
                  hidden=(64, 32), passes: int = NETWORK_PASSES, seed: int = 13) -> PipelineModel:
    """A linear model on sparse categorical cells stacked with a network on dense inputs.

    Both parts are fitted on ``train``.  The network's training length is
    chosen on ``validate`` (early stopping), and a logistic combiner of the
    two parts' raw outputs (log-odds) is fitted on ``validate`` too.  The
    result is one ``PipelineModel`` holding every stage, so scoring needs raw
    columns only.
    """
    d_stages, d_out = _imputed(deep, prefix="d_")
    d_stages.append(VectorAssembler(inputCols=d_out, outputCol="d_vec"))
    d_stages.append(StandardScaler(inputCol="d_vec", outputCol="d_features", withMean=True,
                                   withStd=True))
    dense_model = Pipeline(stages=d_stages).fit(train)
    prepared, checked = dense_model.transform(train), dense_model.transform(validate)
    w_stages, w_out = _categorical_stages(wide, prefix="w_")
    w_stages.append(VectorAssembler(inputCols=w_out, outputCol="w_features"))
    encoder = Pipeline(stages=w_stages).fit(train)
    # Rows with the same cells and label weigh as one: there are few cells, however many rows.
    cells = encoder.transform(train.groupBy(*wide, "label").agg(F.count("*").cast("double").alias("w_rows")))
    linear = LogisticRegression(featuresCol="w_features", labelCol="label", regParam=1e-4, weightCol="w_rows",
                                maxIter=WIDE_ROUNDS, probabilityCol="w_prob",
                                rawPredictionCol="w_raw", predictionCol="w_pred").fit(cells)
    net = _fit_network(prepared, checked, [len(deep), *hidden, 2], passes, seed)
    base = PipelineModel(stages=dense_model.stages + encoder.stages + [linear, net])
    # Raw outputs of both parts are their (paired) log-odds; the combiner weighs them.
    combiner = Pipeline(stages=[
        VectorAssembler(inputCols=["w_raw", "d_raw"], outputCol="c_features"),
        LogisticRegression(featuresCol="c_features", labelCol="label", regParam=1e-6, maxIter=100)])
    comb_model = combiner.fit(base.transform(validate))
    return PipelineModel(stages=base.stages + comb_model.stages)


def linear_attributions(df: DataFrame, names: list[str], weights: list[float], intercept: float,
                        baseline: dict[str, float]) -> DataFrame:
    """Exact Shapley attributions of a logistic model's probability.

    For each subset of the inputs, the probability with those inputs from the row
    and the others from the baseline. An input's attribution is its mean effect
    over all orders of adding inputs, so they sum to the gap between the row's
    probability and the baseline's. Meant for a few inputs: ``2 ** n`` columns.
    """
    every = range(len(names))

    def probability(known: frozenset[int]):
        margin = F.lit(float(intercept))
        for i in every:
            margin = margin + F.lit(weights[i]) * (F.col(names[i]) if i in known else F.lit(baseline[names[i]]))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def attribution(i: int):
        total = F.lit(0.0)
        for size in range(len(names)):
            share = math.factorial(size) * math.factorial(len(names) - size - 1) / math.factorial(len(names))
            for others in combinations([k for k in every if k != i], size):
                gain = probability(frozenset((*others, i))) - probability(frozenset(others))
                total = total + F.lit(share) * gain
        return total

    return df.withColumns({"prob_ontime": probability(frozenset(every)), "baseline_prob": probability(frozenset()),
                           **{f"attr_{n}": attribution(i) for i, n in enumerate(names)}})


def sampled_attributions(model: PipelineModel, df: DataFrame, baseline: dict, orders: int = 8, seed: int = 13) -> DataFrame:
    """Shapley attributions of any model's probability, sampled over orders of its inputs.

    Along each order the inputs change one by one from ``baseline`` (name to value) to
    the row's own, and each gets the change in probability that it brings. Orders come
    in pairs, one the reverse of the other, and are the same for all rows. So a row is
    scored once for each distinct mix of own and baseline values, in one pass, and the
    attributions always sum to the gap between its probability and the baseline's.

    Adds prob_ontime, baseline_prob and attr_<name>. A null in an input counts as the
    row's own value.
    """
    names, draw = list(baseline), random.Random(seed)
    walks = [w for _ in range((orders + 1) // 2) for w in [draw.sample(names, len(names))] for w in (w, w[::-1])]
    mixes: dict[frozenset, dict[str, float]] = {frozenset(): {}, frozenset(names): {}}
    for walk in walks:
        for k, name in enumerate(walk):
            for own, sign in ((frozenset(walk[:k]), -1), (frozenset(walk[:k + 1]), 1)):
                share = mixes.setdefault(own, {})
                share[name] = share.get(name, 0.0) + sign / len(walks)

    def of_mix(value) -> F.Column:
        return F.element_at(F.array(*[F.lit(value(own, share)) for own, share in mixes.items()]), F.col("_mix") + 1)

    types = dict(df.dtypes)
    rows = df.select(F.monotonically_increasing_id().alias("_row"), F.struct(*df.columns).alias("_own"), *df.columns)
    rows = rows.withColumn("_mix", F.explode(F.sequence(F.lit(0), F.lit(len(mixes) - 1))))
    rows = rows.withColumns({n: F.when(of_mix(lambda own, _, n=n: n in own), F.col(n)).otherwise(F.lit(baseline[n]).cast(types[n]))
                             for n in names})
    scored = predict(model, rows).select("_row", "_own", "_mix", "prob_ontime")
    # The row's own values are part of the key: sums alone are added up in a hash table, without sorting all mixes.
    found = scored.groupBy("_row", "_own").agg(
        F.max(F.when(F.col("_mix") == 1, F.col("prob_ontime"))).alias("prob_ontime"),
        F.max(F.when(F.col("_mix") == 0, F.col("prob_ontime"))).alias("baseline_prob"),
        *[F.sum(F.col("prob_ontime") * of_mix(lambda _, share, n=n: share.get(n, 0.0))).alias(f"attr_{n}") for n in names])
    return found.select("_own.*", "prob_ontime", "baseline_prob", *[f"attr_{n}" for n in names])

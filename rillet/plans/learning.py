"""Learning jobs: features, splits, metrics, MLlib models, forecasts and saved-model scoring."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StandardScaler, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import learning as ml
from rillet.operators.auto_model import choose_model
from rillet.operators.payloads import forum_posts
from rillet.plans.extraction import post_text
from rillet.session import new_work_dir, path_exists, read_table, work_root

HEART_KEY, HEART_LABEL = "record_id", "target"
DEFAULT_SEED = 42


def _heart(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "heart_records")


def heart_features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (HEART_KEY, HEART_LABEL)]


def train_test_split(spark: SparkSession, base: str, seed: int = DEFAULT_SEED, test_fraction: float = 0.2) -> DataFrame:
    """Each training row assigned to train or test, reproducibly for a seed."""
    return _heart(spark, base).select(HEART_KEY, ml.split_column(F.col(HEART_KEY), seed, test_fraction).alias("split"))


def oversample(spark: SparkSession, base: str, out_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Copies per training row that balance the label classes; writes the oversampled table."""
    h = _heart(spark, base)
    copies = ml.oversample_copies(h, HEART_KEY, HEART_LABEL, seed)
    out_dir = out_dir or new_work_dir(spark, "heart_oversampled")
    (h.join(copies.select(HEART_KEY, "copies"), HEART_KEY)
     .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
     .drop("copies", "_copy").write.mode("overwrite").parquet(out_dir))
    return copies


def infer_features(spark: SparkSession, base: str) -> DataFrame:
    """Which training columns are categorical, and the task the label implies."""
    return ml.infer_features(spark, _heart(spark, base), HEART_LABEL, [HEART_KEY])


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    """Trip cities label-encoded in code-point order and one-hot encoded without the first level."""
    trips = read_table(spark, base, "trips").select("id", "city")
    return ml.encode_categories(trips, "city").select("id", "city", "city_code", "city_onehot")


SCALED_FEATURES = ["age", "trestbps", "chol", "thalach", "oldpeak"]


def scale_features(spark: SparkSession, base: str, fit_split: DataFrame | None = None) -> DataFrame:
    """Continuous features min-max scaled to [0, 1], fitted on all rows or on a given training split."""
    h = _heart(spark, base)
    fit_rows = h if fit_split is None else h.join(fit_split.where(F.col("split") == "train").select(HEART_KEY),
                                                  HEART_KEY, "left_semi")
    bounds = ml.fit_min_max(fit_rows, SCALED_FEATURES)
    return h.select(HEART_KEY, *[ml.min_max_scale(c, *bounds[c]).alias(c) for c in SCALED_FEATURES])


def prune_correlated(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Features kept after dropping one of each pair with |Pearson r| above the threshold."""
    h = _heart(spark, base)
    return ml.prune_correlated(spark, h, heart_features(h), threshold)


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts and scores of the rule thalach >= 150 against the label."""
    h = _heart(spark, base).where(F.col("thalach").isNotNull() & F.col(HEART_LABEL).isNotNull())
    pred = (F.col("thalach") >= 150).cast("int")
    a = F.col(HEART_LABEL)
    c = h.agg(F.count_if((pred == 1) & (a == 1)).alias("tp"), F.count_if((pred == 1) & (a != 1)).alias("fp"),
              F.count_if((pred != 1) & (a == 1)).alias("fn"), F.count_if((pred != 1) & (a != 1)).alias("tn"))
    def d(x):
        return F.col(x).cast("double")
    prec = F.try_divide(d("tp"), d("tp") + d("fp"))
    rec = F.try_divide(d("tp"), d("tp") + d("fn"))
    return c.select("tp", "fp", "fn", "tn",
                    F.try_divide(d("tp") + d("tn"), d("tp") + d("fp") + d("fn") + d("tn")).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"), ml.f_score(prec, rec).alias("f_score"))


CLASSIFICATION_METRICS_SQL = """
with c as (select count(*) filter (where thalach >= 150 and target = 1) tp,
  count(*) filter (where thalach >= 150 and target <> 1) fp,
  count(*) filter (where thalach < 150 and target = 1) fn,
  count(*) filter (where thalach < 150 and target <> 1) tn
  from heart_records where thalach is not null and target is not null),
s as (select *, (tp + tn) / (tp + fp + fn + tn)::double accuracy,
  case when tp + fp > 0 then tp / (tp + fp)::double end p, case when tp + fn > 0 then tp / (tp + fn)::double end r from c)
select tp, fp, fn, tn, accuracy, p "precision", r "recall", case when p + r > 0 then 2 * p * r / (p + r) end f_score from s
"""


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return ml.persistence_pairs(ml.price_series(read_table(spark, base, "price_ticks")))


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Error measures of the persistence forecast of ticker prices."""
    return ml.regression_metrics(_pairs(spark, base))


_SERIES_SQL = """
with s as (select ticker, time_created, max(price)::double v from price_ticks where price is not null group by 1, 2),
p as (select ticker, time_created, lag(v) over (partition by ticker order by time_created) predicted, v actual from s)
"""

REGRESSION_METRICS_SQL = _SERIES_SQL + """
select count(*) n, avg((predicted - actual) ^ 2) mse, avg((ln(1 + predicted) - ln(1 + actual)) ^ 2) msle,
  avg(abs(predicted - actual)) mae, 1 - sum((predicted - actual) ^ 2) / (var_pop(actual) * count(*)) r2
from p where predicted is not null
"""


def direction_score(spark: SparkSession, base: str) -> DataFrame:
    """F-score of the persistence forecast moving the same way as the price."""
    return ml.direction_counts(_pairs(spark, base))


DIRECTION_SCORE_SQL = _SERIES_SQL + """,
d as (select actual - lag(actual) over w da, predicted - lag(predicted) over w dp
      from p where predicted is not null window w as (partition by ticker order by time_created)),
c as (select count(*) filter (where da * dp > 0) hits,
  count(*) filter (where not (da * dp > 0) and dp < 0) misses,
  count(*) filter (where not (da * dp > 0) and not (dp < 0)) false_alarms from d where da is not null),
f as (select *, case when hits + false_alarms > 0 then hits / (hits + false_alarms)::double end p,
  case when hits + misses > 0 then hits / (hits + misses)::double end r from c)
select hits, misses, false_alarms, case when p + r > 0 then 2 * p * r / (p + r) end f_score from f
"""


def tolerance_scores(spark: SparkSession, base: str) -> DataFrame:
    """5% tolerance-band scores of the persistence forecast, with shares and correlation."""
    return ml.tolerance_scores(_pairs(spark, base))


def sequence_windows(spark: SparkSession, base: str, n: int = 60, offset: int = 0) -> DataFrame:
    """Per-ticker training windows: the previous 60 prices as inputs and the current price as target."""
    return ml.windows(ml.price_series(read_table(spark, base, "price_ticks")), n, offset)


def forecast_series(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Per ticker: scale, window, train a linear forecaster in time order, score it, predict the next price.

    Each ticker's coefficients and scaler are saved below ``model_dir``.
    """
    win = ml.windows(ml.price_series(read_table(spark, base, "price_ticks")), 60, 0)
    fitted = ml.forecast_series(win)
    model_dir = model_dir or new_work_dir(spark, "forecast_models")
    fitted.write.mode("overwrite").partitionBy("ticker").parquet(model_dir)
    return spark.read.schema(fitted.schema).parquet(model_dir).select(
        "ticker", "windows", "test_mae", "direction_f", "next_value")


def _complete_heart(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    h = _heart(spark, base)
    feats = heart_features(h)
    return h.na.drop(subset=feats + [HEART_LABEL]), feats


def _split(df: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    s = df.withColumn("_split", ml.split_column(F.col(HEART_KEY), seed))
    return s.where(F.col("_split") == "train").drop("_split"), s.where(F.col("_split") == "test").drop("_split")


def linear_regression(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Least-squares trip fare on distance and duration; coefficients in original units."""
    t = read_table(spark, base, "trips")
    rows = (t.where((F.col("status") == "completed") & F.col("fare").isNotNull() & F.col("distance_km").isNotNull()
                    & (F.col("distance_km") > 0))
            .select(F.col("distance_km").cast("double").alias("distance_km"),
                    (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("end_at")) / F.lit(60_000_000.0))
                    .alias("duration_min"), F.col("fare").cast("double").alias("label")))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["distance_km", "duration_min"], outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                                             elasticNetParam=0.0, solver="normal", standardization=True)])
    model = pipe.fit(rows)
    model.write().overwrite().save(model_dir or new_work_dir(spark, "fare_model"))
    lr = model.stages[-1]
    n = lr.summary.numInstances
    coefs = [("intercept", float(lr.intercept)), ("distance_km", float(lr.coefficients[0])),
             ("duration_min", float(lr.coefficients[1]))]
    return spark.createDataFrame([(t_, c, int(n)) for t_, c in coefs], "term string, coefficient double, n bigint")


def _prob1(col="probability"):
    return vector_to_array(F.col(col))[1]


def random_forest(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random forest on the training rows (classifier up to 20 label values), predicting held-out rows."""
    df, feats = _complete_heart(spark, base)
    train, test = _split(df, seed)
    n_labels = df.agg(F.count_distinct(HEART_LABEL)).first()[0]
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    if n_labels <= 20:
        model = Pipeline(stages=[asm, RandomForestClassifier(labelCol=HEART_LABEL, numTrees=100, maxDepth=10,
                                                             seed=seed)]).fit(train)
        out = model.transform(test)
        return out.select(HEART_KEY, F.col("prediction").cast("int").alias("prediction"),
                          _prob1().alias("probability"))
    model = Pipeline(stages=[asm, RandomForestRegressor(labelCol=HEART_LABEL, numTrees=100, seed=seed)]).fit(train)
    return model.transform(test).select(HEART_KEY, F.round("prediction").cast("int").alias("prediction"),
                                        F.lit(None).cast("double").alias("probability"))


def compare_models(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Five classifier families on one split, ranked by test accuracy."""
    df, feats = _complete_heart(spark, base)
    train, test = _split(df, seed)
    train = train.cache()
    asm = VectorAssembler(inputCols=feats, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    families = {
        "logistic_regression": LogisticRegression(labelCol=HEART_LABEL, maxIter=100),
        "decision_tree": DecisionTreeClassifier(labelCol=HEART_LABEL, maxDepth=8, seed=seed),
        "random_forest": RandomForestClassifier(labelCol=HEART_LABEL, numTrees=50, maxDepth=10, seed=seed),
        "gradient_boosted_trees": GBTClassifier(labelCol=HEART_LABEL, maxIter=20, maxDepth=5, seed=seed),
        "linear_svm": LinearSVC(labelCol=HEART_LABEL, maxIter=100),
    }
    rows = []
    for name, est in families.items():
        pred = Pipeline(stages=[asm, scaler, est]).fit(train).transform(test)
        p, a = F.col("prediction"), F.col(HEART_LABEL).cast("double")
        c = pred.agg(F.count(F.lit(1)).alias("n"), F.count_if(p == a).alias("ok"),
                     F.count_if((p == 1) & (a == 1)).alias("tp"), F.count_if((p == 1) & (a != 1)).alias("fp"),
                     F.count_if((p != 1) & (a == 1)).alias("fn")).first()
        acc = c["ok"] / c["n"] if c["n"] else None
        prec = c["tp"] / (c["tp"] + c["fp"]) if c["tp"] + c["fp"] else None
        rec = c["tp"] / (c["tp"] + c["fn"]) if c["tp"] + c["fn"] else None
        f = (2 * prec * rec / (prec + rec) if prec + rec else 0.0) if prec is not None and rec is not None else None
        rows.append((name, acc, f))
    train.unpersist()
    ranked = spark.createDataFrame(rows, "model string, accuracy double, f_score double")
    from pyspark.sql import Window
    return ranked.select("*", F.rank().over(Window.orderBy(F.desc("accuracy"))).cast("int").alias("rank"))


def auto_train(spark: SparkSession, base: str, model_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tuned, bagged and blended classifiers of the training rows; the one that does best on unseen training rows is saved."""
    df, feats = _complete_heart(spark, base)
    train, test = _split(df, seed)
    rows, model = choose_model(train, test, HEART_KEY, HEART_LABEL, feats, seed=seed)
    model.write().overwrite().save(model_dir or new_work_dir(spark, "chosen_model"))
    return spark.createDataFrame(rows, "stage string, model string, valid_f double, test_f double, test_accuracy double, chosen boolean")


def kmeans_quantize(spark: SparkSession, base: str, k: int = 16, seed: int = DEFAULT_SEED) -> DataFrame:
    """Trip start points clustered into 16 centres, each point replaced by its nearest centre."""
    t = read_table(spark, base, "trips").select("id", "start_lat", "start_lon")
    asm = VectorAssembler(inputCols=["start_lat", "start_lon"], outputCol="features")
    pts = asm.transform(t)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-10, initSteps=5).fit(pts)
    centers = model.clusterCenters()
    lat = F.array(*[F.lit(float(c[0])) for c in centers])
    lon = F.array(*[F.lit(float(c[1])) for c in centers])
    out = model.transform(pts)
    idx = F.col("prediction") + 1
    return out.select("id", F.col("prediction").cast("int").alias("cluster"),
                      F.element_at(lat, idx).alias("center_lat"), F.element_at(lon, idx).alias("center_lon"))


def models_root(spark: SparkSession) -> str:
    return work_root(spark) + "/models"


def score_with_saved_model(spark: SparkSession, base: str, entity: str = "heart",
                           root: str | None = None) -> DataFrame:
    """Score training rows with the model saved under ``entity``, training and saving it first if absent.

    The model folder holds the fitted pipeline (scaler and classifier), its feature list
    and its training scores; input whose feature count differs is rejected.
    """
    df, feats = _complete_heart(spark, base)
    path = f"{root or models_root(spark)}/{entity}"
    model, meta = None, None
    if path_exists(spark, f"{path}/meta"):
        model = PipelineModel.load(f"{path}/pipeline")
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    if model is None:
        pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="raw"),
                                StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                                LogisticRegression(labelCol=HEART_LABEL, maxIter=100)])
        model = pipe.fit(df)
        model.write().overwrite().save(f"{path}/pipeline")
        meta = {"features": feats, "label": HEART_LABEL}
        spark.createDataFrame([(json.dumps(meta),)], "v string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
        _score(model, df).write.mode("overwrite").parquet(f"{path}/training_scores")
    if len(meta["features"]) != len(feats):
        raise ValueError(f"input has {len(feats)} features; the saved model expects {len(meta['features'])}")
    return _score(model, df)


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(HEART_KEY, F.col("prediction").cast("int").alias("prediction"),
                                      _prob1().alias("probability"))


def classify_text(spark: SparkSession, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train a text classifier on flaired forum posts and label every post with a score."""
    posts = forum_posts(read_table(spark, base, "api_payloads").where(F.col("source") == "forum")) \
        .select("payload_id", "position", post_text().alias("text"), "link_flair_text")
    train = posts.where(F.col("link_flair_text").isNotNull())
    indexer = StringIndexer(inputCol="link_flair_text", outputCol="label").fit(train)
    pipe = Pipeline(stages=[indexer, Tokenizer(inputCol="text", outputCol="words"),
                            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
                            IDF(inputCol="tf", outputCol="features"),
                            LogisticRegression(maxIter=100, regParam=0.01, family="multinomial")])
    model = pipe.fit(train)
    out = model.stages[-1].transform(model.stages[-2].transform(model.stages[-3].transform(
        model.stages[-4].transform(posts))))
    out = IndexToString(inputCol="prediction", outputCol="label", labels=indexer.labels).transform(out)
    return out.select("payload_id", "position", "label",
                      F.round(F.array_max(vector_to_array(F.col("probability"))), 4).alias("score"))

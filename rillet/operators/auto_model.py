"""Choosing a classifier: families are ranked, the best tuned, bagged and blended, and one candidate is kept.

Every candidate is a set of fitted models that vote, so all of them are scored in one pass over the rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

#: For each family an untuned model and the settings that tuning tries besides its own.
FAMILIES: dict[str, tuple[type[Estimator], dict, list[dict]]] = {
    "logistic_regression": (LogisticRegression, {"maxIter": 50}, [{"regParam": 0.01}, {"regParam": 0.1}]),
    "decision_tree": (DecisionTreeClassifier, {"maxDepth": 6}, [{"maxDepth": 4}, {"maxDepth": 8, "minInstancesPerNode": 20}]),
    "random_forest": (RandomForestClassifier, {"numTrees": 30, "maxDepth": 8, "seed": 1}, [{"maxDepth": 5}]),
    "gradient_boosted_trees": (GBTClassifier, {"maxIter": 10, "maxDepth": 4, "seed": 1}, [{"maxDepth": 3}]),
    "linear_svm": (LinearSVC, {"maxIter": 50}, [{"regParam": 0.01}, {"regParam": 0.1}]),
    "naive_bayes": (NaiveBayes, {"modelType": "gaussian"}, [{"smoothing": 0.1}]),
}


@dataclass
class Candidate:
    """Models that vote on a label of 0 or 1; ``stage`` tells how they came about."""

    stage: str
    name: str
    models: list[Model]

    def vote(self) -> str:
        """The SQL expression of the prediction, once every model has added its own."""
        votes = " + ".join(f"`{model.getPredictionCol()}`" for model in self.models)
        return f"cast({votes} > {len(self.models) / 2} as double)"


class Trainer:
    """Fits models with ``features`` and ``label`` columns; each model writes to columns of its own."""

    def __init__(self, label: str, parallel: int = 4):
        self.label, self.fitted, self.pool = label, 0, ThreadPoolExecutor(parallel)

    def fit(self, wanted: list[tuple[str, dict, DataFrame]]) -> list[Model]:
        """A model for each ``(family, settings, rows)``, several at a time, as most of a fit is waiting for small jobs."""
        numbers = range(self.fitted, self.fitted + len(wanted))
        self.fitted += len(wanted)
        return list(self.pool.map(self._fit, numbers, wanted))

    def _fit(self, number: int, wanted: tuple[str, dict, DataFrame]) -> Model:
        family, settings, rows = wanted
        kind, usual, _ = FAMILIES[family]
        estimator = kind(labelCol=self.label, **usual | settings)
        for name in ("predictionCol", "rawPredictionCol", "probabilityCol"):
            if estimator.hasParam(name):
                estimator.set(estimator.getParam(name), f"_{name}{number}")
        return estimator.fit(rows)


def f_scores(rows: DataFrame, label: str, candidates: list[Candidate], unseen: Column) -> list[tuple[float, float, float]]:
    """F-score over the ``unseen`` rows, then F-score and accuracy over all others, of each candidate."""
    scored, names = rows, [f"_vote{k}" for k in range(len(candidates))]
    for model in {model.uid: model for candidate in candidates for model in candidate.models}.values():
        scored = model.transform(scored)
    scored = scored.select(unseen.alias("_unseen"), (F.col(label) == 1).alias("_true"),
                           *((F.expr(candidate.vote()) == 1).alias(name) for name, candidate in zip(names, candidates)))
    sums = []
    for part in (F.col("_unseen"), ~F.col("_unseen")):
        for name in names:
            hit, said = F.col("_true") & F.col(name), F.col("_true").cast("int") + F.col(name).cast("int")
            sums += [F.coalesce(2 * F.count_if(part & hit) / F.nullif(F.sum(F.when(part, said)), F.lit(0)), F.lit(0.0))]
    accuracy = [F.avg(F.when(~F.col("_unseen"), (F.col("_true") == F.col(name)).cast("double"))) for name in names]
    row, n = scored.agg(*(c.alias(f"s{k}") for k, c in enumerate([*sums, *accuracy]))).first(), len(names)
    return [(row[k], row[n + k], row[2 * n + k]) for k in range(n)]


def resample(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Rows drawn with replacement: each as often as a hash of its key says, once on average."""
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    chances, total, copies = [0.367879, 0.367879, 0.183940, 0.061313, 0.015328], 0.0, F.lit(0)  # Poisson with mean one
    for chance in chances:
        total += chance
        copies = copies + (draw >= total).cast("int")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")


def choose_model(train: DataFrame, test: DataFrame, key: str, label: str, features: list[str], best: int = 5, bags: int = 3,
                 seed: int = 42) -> tuple[list[tuple], PipelineModel]:
    """``(stage, model, valid_f, test_f, test_accuracy, chosen)`` of every candidate, and the chosen one as a pipeline.

    A fifth of ``train`` is kept from all fits; ranking, tuning and the final choice go by the F-score on it. ``test`` is
    only scored. The pipeline adds ``prediction`` to rows that have the ``features``.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_raw")
    unseen = F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit("valid")), F.lit(5)) == 0
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(assembler.transform(train.where(~unseen)))
    ready = lambda rows: scaler.transform(assembler.transform(rows)).select(key, label, "features")
    fit_rows = ready(train).where(~unseen).persist()
    held = ready(train).where(unseen).withColumn("_valid", F.lit(True)).union(ready(test).withColumn("_valid", F.lit(False))).persist()
    trainer = Trainer(label)
    valid = held.where("_valid")

    plain = [Candidate("untuned", name, [model]) for name, model in zip(FAMILIES, trainer.fit([(name, {}, fit_rows) for name in FAMILIES]))]
    ranked = sorted(zip(f_scores(valid, label, plain, F.lit(True)), plain), key=lambda pair: -pair[0][0])[:best]
    tries = [(base.name, settings, fit_rows) for _, base in ranked for settings in FAMILIES[base.name][2]]
    options = [({}, Candidate("tuned", base.name, base.models)) for _, base in ranked]
    options += [(settings, Candidate("tuned", name, [model])) for (name, settings, _), model in zip(tries, trainer.fit(tries))]
    leading: dict[str, tuple[float, dict, Candidate]] = {}
    for (score, *_), (settings, candidate) in zip(f_scores(valid, label, [candidate for _, candidate in options], F.lit(True)), options):
        if candidate.name not in leading or score > leading[candidate.name][0]:
            leading[candidate.name] = score, settings, candidate
    tuned = [candidate for _, _, candidate in leading.values()]
    samples = [resample(fit_rows, key, seed + k) for k in range(bags)]
    models = iter(trainer.fit([(name, settings, sample) for name, (_, settings, _) in leading.items() for sample in samples]))
    bagged = [Candidate("bagged", name, [next(models) for _ in samples]) for name in leading]
    blend = Candidate("blended", "blend", [base.models[0] for _, base in ranked])

    candidates = [*tuned, *bagged, blend]
    results = f_scores(held, label, candidates, F.col("_valid"))
    chosen = max(range(len(candidates)), key=lambda k: results[k][0])
    trainer.pool.shutdown()
    fit_rows.unpersist()
    held.unpersist()
    vote = SQLTransformer(statement=f"SELECT *, {candidates[chosen].vote()} AS prediction FROM __THIS__")
    rows = [(c.stage, c.name, *result, k == chosen) for k, (c, result) in enumerate(zip(candidates, results))]
    return rows, PipelineModel([assembler, scaler, *candidates[chosen].models, vote])

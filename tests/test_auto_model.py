"""The automatic choice of a classifier, on rows made up for these tests."""

import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rillet.operators import auto_model


def table(spark, n, flip=0.1, seed=1):
    rng = random.Random(seed)
    rows = [(i, x := rng.random(), y := rng.random(), int((x + y > 1) != (rng.random() < flip))) for i in range(n)]
    return spark.createDataFrame(rows, "id long, x double, y double, label int").repartition(2)


def test_candidates_choice_and_saved_model(spark, tmp_path):
    train, test = table(spark, 1500), table(spark, 400, seed=2)
    rows, model = auto_model.choose_model(train, test, "id", "label", ["x", "y"])
    assert [stage for stage, *_ in rows] == ["tuned"] * 5 + ["bagged"] * 5 + ["blended"] and len({row[:2] for row in rows}) == 11
    best = [row for row in rows if row[5]]
    assert len(best) == 1 and best[0][2] == max(row[2] for row in rows) and best[0][4] > 0.8

    model.save(f"{tmp_path}/model")
    scored = PipelineModel.load(f"{tmp_path}/model").transform(test)
    assert abs(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] - best[0][4]) < 1e-9

    # other labels in the test rows change their scores and nothing else
    again, _ = auto_model.choose_model(train, test.withColumn("label", 1 - F.col("label")), "id", "label", ["x", "y"])
    assert [row[:3] + row[5:] for row in again] == [row[:3] + row[5:] for row in rows] and again[0][4] != rows[0][4]


def test_resampling_draws_once_on_average(spark):
    rows = table(spark, 4000)
    drawn = auto_model.resample(rows, "id", 7).groupBy("id").count()
    assert abs(drawn.agg(F.sum("count")).first()[0] / 4000 - 1) < 0.05 and abs(drawn.count() / 4000 - 0.632) < 0.03

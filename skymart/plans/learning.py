"""Learning from physical flights: arrival delay regression and cancellation or diversion risk.

Features are known before departure: route, operating airline, scheduled UTC departure hour, weekday,
month, scheduled block minutes and whether the flight is sold under other codes. Flights are split by
flight date: the latest fifth of the flights is held out, so the model is scored on days it never saw.
Every physical flight gets a prediction, with its split, so held-out accuracy can be measured on the output.
Training runs on Spark ML (distributed gradient steps over the feature vectors), not on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart import session
from skymart.functions import calendar
from skymart.plans.physical import GRAIN

CATEGORICAL = ["departure_airport_iata", "arrival_airport_iata", "operating_code", "dep_hour", "weekday", "month"]
NUMERIC = ["block_minutes", "sold_as_codeshare"]
HOLDOUT_SHARE = 0.2
PENALTIES = [1.0, 30.0, 1000.0]


def features(operating: DataFrame) -> DataFrame:
    """Pre-departure features of every physical flight (``operating`` carries ``operating_code``)."""
    ds, as_ = F.col("departure_scheduled"), F.col("arrival_scheduled")
    block = F.when(ds.isNotNull() & as_.isNotNull() & (as_ > ds), calendar.whole_minutes_between(ds, as_))
    return operating.select(
        *GRAIN, "flight_status", "arrival_delay_minutes",
        F.coalesce("operating_code", F.lit("?")).alias("operating_code"),
        F.coalesce(F.hour(ds).cast("string"), F.lit("?")).alias("dep_hour"),
        F.dayofweek("flight_date").cast("string").alias("weekday"),
        F.month("flight_date").cast("string").alias("month"),
        F.coalesce(block, F.lit(0)).cast("double").alias("block_minutes"),
        (F.col("codeshare_count") > 0).cast("double").alias("sold_as_codeshare"))


def with_split(df: DataFrame, holdout: float = HOLDOUT_SHARE) -> DataFrame:
    """Mark the flights of the latest days as 'test', about ``holdout`` of all, the rest as 'train'.

    The first of those days is a quantile over flights, so a few flights with far-off dates do not move it.
    """
    cut = df.agg(F.percentile_approx(F.unix_date("flight_date"), 1 - holdout, 10_000).alias("cut")).select(F.lit(1).alias("__one"), "cut")
    return (df.withColumn("__one", F.lit(1)).join(F.broadcast(cut), "__one")
            .withColumn("split", F.when(F.unix_date("flight_date") >= F.col("cut"), "test").otherwise("train"))
            .drop("__one", "cut"))


def prepared(operating: DataFrame) -> DataFrame:
    """Features and split, checkpointed once: model fitting reads its input many times, and each read must
    not parse the feed again."""
    session.checkpoint_dir(operating.sparkSession)
    return with_split(features(operating)).checkpoint(eager=True)


def _encoder_stages():
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return [StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features")]


def _fitted(estimator, evaluator, train: DataFrame):
    """Fit the encoders and the estimator with the penalty that does best on a quarter of the training flights.

    Few flights call for a large penalty, which takes the model towards a constant; many for a small one.
    """
    pipeline = Pipeline(stages=[*_encoder_stages(), estimator])
    grid = ParamGridBuilder().addGrid(estimator.regParam, PENALTIES).build()
    return TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, seed=1).fit(train)


def delay_prediction(operating: DataFrame) -> DataFrame:
    """Predicted arrival delay for every physical flight from a regularised linear model."""
    data = prepared(operating)
    train = data.filter((F.col("split") == "train") & F.col("arrival_delay_minutes").isNotNull()).withColumn(
        "label", F.col("arrival_delay_minutes").cast("double"))
    model = _fitted(LinearRegression(elasticNetParam=0.0, maxIter=50), RegressionEvaluator(), train)
    return model.transform(data).select(*GRAIN, "split", "arrival_delay_minutes",
                                        F.col("prediction").alias("predicted_arrival_delay"))


def cancellation_risk(operating: DataFrame) -> DataFrame:
    """Probability that each physical flight ends cancelled or diverted, from a logistic model."""
    data = prepared(operating).withColumn(
        "label", F.coalesce(F.col("flight_status").isin("cancelled", "diverted"), F.lit(False)).cast("double"))
    model = _fitted(LogisticRegression(maxIter=50), MulticlassClassificationEvaluator(metricName="logLoss"), data.filter(F.col("split") == "train"))
    return model.transform(data).select(*GRAIN, "split", F.col("label").cast("int").alias("cancelled_or_diverted"),
                                        vector_to_array("probability")[1].alias("risk"))

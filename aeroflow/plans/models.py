"""Learned models of delays and routes (Spark MLlib).

Delays are learned from the history of finished flights, by facts known before
departure: carrier, route, scheduled hour, weekday, month, distance, the
weather forecast and how late the aircraft's previous flight ran.  Training
uses the flights before a cut-off date and scoring the flights from it on,
so every model is judged on later, unseen flights.  Categorical codes are
indexed with an "unknown" bucket, so codes first seen after training still
score.  Training is distributed (tree aggregation of gradients), and no
step collects flights to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.plans.analytics import flights
from aeroflow.session import fresh_dir, read_table, shared_dir

CATEGORICAL = ["uniquecarrier", "origin", "dest", "forecast"]
CALENDAR = ["hour", "weekday", "month_of_year"]
NUMERIC = ["distance_known", "inbound_late", "inbound_early"]
DEFAULT_CUTOFF = "2008-07-01"


def departure_features(history: DataFrame) -> DataFrame:
    """What is known of each flight before it departs; a flight recorded twice counts once.

    Codes and forecasts are compared without case and outer spaces.  A missing
    distance counts as 0 and a missing previous flight as one that was on time.
    """
    inbound = F.coalesce("inbound_delay", F.lit(0)).cast("double")
    return (history.dropDuplicates(["history_id"])
            .withColumns({c: F.coalesce(F.nullif(F.upper(F.trim(c)), F.lit("")), F.lit("?")) for c in CATEGORICAL})
            .withColumns({
                "hour": F.floor(F.coalesce("crsdeptime", F.lit(0)) / 100).cast("double"),
                "weekday": F.coalesce(F.dayofweek("flightdate"), F.lit(0)).cast("double"),
                "month_of_year": F.coalesce(F.month("flightdate"), F.lit(0)).cast("double"),
                "distance_known": F.coalesce("distance", F.lit(0)).cast("double"),
                "inbound_late": F.greatest(inbound, F.lit(0.0)), "inbound_early": F.least(inbound, F.lit(0.0)),
                "isdelayed": F.col("arrdelay") > 15}))


def _feature_stages() -> list:
    encoded = [f"{c}_vec" for c in CATEGORICAL + CALENDAR]
    return [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL] + CALENDAR, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)]


def materialized(df: DataFrame) -> DataFrame:
    """Write the feature table to the checkpoint folder and read it from there.

    Training passes over its input many times; without this every pass
    would re-run the cleaning from raw rows.  A reliable checkpoint also
    survives lost executors and keeps the lineage short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(model: PipelineModel, name: str) -> PipelineModel:
    """Save a fitted model to a fresh folder under the checkpoint folder and load it back.

    The loaded model is what scores: it carries no training summary (which
    holds the training DataFrame), so the scoring tasks stay small and
    serializable, and the saved copy can score later batches.
    """
    path = fresh_dir(SparkSession.getActiveSession(), name)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def scored_later(features: DataFrame, estimator, label: Column, name: str, cutoff: str) -> DataFrame:
    """Learn ``label`` from the flights before ``cutoff`` that have one; score all flights from then on."""
    rows, first = materialized(features), F.to_date(F.lit(cutoff))
    learned = rows.filter(F.col("flightdate") < first).withColumn("label", label.cast("double")).filter("label IS NOT NULL")
    return saved(Pipeline(stages=[*_feature_stages(), estimator]).fit(learned), name).transform(
        rows.filter(F.col("flightdate") >= first))


FLIGHT = ["history_id", "flightdate", "uniquecarrier", "origin", "dest"]


def delay_classifier(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Probability of arriving more than 15 minutes late for every flight from ``cutoff`` on, learned from earlier ones."""
    learner = LogisticRegression(maxIter=50, regParam=0.01)
    scored = scored_later(departure_features(read_table(spark, data_dir, "flight_history")), learner, F.col("isdelayed"),
                          "delay_classifier", cutoff)
    return scored.select(*FLIGHT, "isdelayed", vector_to_array("probability")[1].alias("delay_probability"),
                         (F.col("prediction") == 1).alias("predicted_delayed"))


def arrival_delay_regression(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Predicted arrival delay in minutes for every flight from ``cutoff`` on, learned from earlier ones."""
    learner = LinearRegression(maxIter=50, regParam=0.1)
    scored = scored_later(departure_features(read_table(spark, data_dir, "flight_history")), learner, F.col("arrdelay"),
                          "arrival_delay_regression", cutoff)
    return scored.select(*FLIGHT, "arrdelay", F.col("prediction").alias("predicted_arrdelay"))


def route_profiles(u: DataFrame) -> DataFrame:
    """Per route: mean arrival delay in each scheduled hour and each calendar month (0 when unflown).

    The profile columns are fixed (24 hours, 12 months), so one aggregate
    builds them and the profile width is bounded.
    """
    base = u.filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    hour_cols = {f"h{h}": F.avg(F.when(F.hour("dep_scheduled_ts") == h, F.col("arrdelay"))) for h in range(24)}
    month_cols = {f"m{m}": F.avg(F.when(F.col("month") == m, F.col("arrdelay"))) for m in range(1, 13)}
    prof = base.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arrdelay").alias("avg_arrdelay"),
        *[v.alias(k) for k, v in {**hour_cols, **month_cols}.items()])
    return prof.fillna(0.0, subset=list(hour_cols) + list(month_cols))


def route_delay_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Routes grouped by k-means over their hourly and monthly delay profiles."""
    prof = materialized(route_profiles(flights(spark, data_dir)))
    dims = [f"h{h}" for h in range(24)] + [f"m{m}" for m in range(1, 13)]
    asm = VectorAssembler(inputCols=dims, outputCol="profile")
    scale = StandardScaler(inputCol="profile", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = saved(Pipeline(stages=[asm, scale, km]).fit(prof), "route_delay_clusters")
    return (model.transform(prof)
            .select("origin", "dest", F.col("cluster").cast("int").alias("cluster"), "flights", "avg_arrdelay"))

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from aeroflow.plans import analytics as A
from aeroflow.plans import models as M


def later_flights(spark, folder):
    history = spark.read.parquet(f"{folder}/flight_history.parquet")
    return history.filter(F.col("flightdate") >= F.lit(M.DEFAULT_CUTOFF).cast("date")).dropDuplicates(["history_id"])


def test_classifier_tells_late_flights_apart(spark, mid_dir):
    scored = M.delay_classifier(spark, mid_dir).cache()
    assert scored.count() == later_flights(spark, mid_dir).count()
    assert scored.filter(~F.col("delay_probability").between(0.0, 1.0)).count() == 0
    known = scored.filter("isdelayed IS NOT NULL").withColumn("label", F.col("isdelayed").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(known) > 0.78


def test_regression_beats_the_mean_on_later_flights(spark, mid_dir, odd_dir):
    scored = M.arrival_delay_regression(spark, mid_dir).cache()
    assert scored.count() == later_flights(spark, mid_dir).count()
    assert RegressionEvaluator(predictionCol="predicted_arrdelay", labelCol="arrdelay", metricName="r2").evaluate(
        scored.filter("arrdelay IS NOT NULL")) > 0.23
    odd = M.arrival_delay_regression(spark, odd_dir)
    assert odd.count() == later_flights(spark, odd_dir).count() and odd.filter("predicted_arrdelay IS NULL").count() == 0


def test_every_route_gets_one_cluster(spark, small_dir):
    got = M.route_delay_clusters(spark, small_dir, k=4)
    routes = A.flights(spark, small_dir).filter(F.col("origin").isNotNull() & F.col("dest").isNotNull()) \
        .select("origin", "dest").distinct().count()
    assert got.count() == routes == got.select("origin", "dest").distinct().count()
    assert got.select("cluster").distinct().count() <= 4

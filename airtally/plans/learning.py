"""Learned predictors and clusters over current flight versions.

Models use only what is known before departure: the schedule (month, day,
weekday, scheduled times and block time, distance), the carrier, flight
number, aircraft and airports, plus the aircraft register and airport
coordinates. Categorical codes enter through target encodings (smoothed
training averages of the label per code), saved as a table beside the
``pyspark.ml`` pipeline so that scoring uses exactly the training encodings.
Training is on flights of 2006-2007 and scoring on 2008.

Each job fits the model, saves it to a new folder in the shared
checkpoint folder, loads it back and scores the test rows with the loaded
model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.calendar import flight_date, iso_weekday
from airtally.functions.clock import clock_minutes
from airtally.functions.parsing import cancelled_flag
from airtally.operators.lookup import sized_broadcast
from airtally.operators.versions import latest_per_key
from airtally.schema import NATURAL_KEY
from airtally.session import fresh_dir
from airtally.sinks.delivery import deliver_table
from airtally.sources.tables import read_table

TRAIN_YEARS = (2006, 2007)
TEST_YEAR = 2008
LATE = 15

# Codes available to the models; each model target-encodes a subset. Codes
# with many values and few rows each (tail or flight numbers, fine pairs)
# are avoided where they would mostly memorise training labels.
CATEGORICAL = ["carrier", "origin", "dest", "route", "carrier_hour", "origin_month",
               "dest_hour", "month_code", "dow_code", "hour_code"]
NUMERIC = ["month", "day", "dow", "dep_minute", "arr_minute", "sched_elapsed_min",
           "distance", "build_year", "origin_lat", "origin_lon", "dest_lat", "dest_lon"]
SCHEDULE = ["dep_minute", "arr_minute", "sched_elapsed_min", "distance"]

DELAY_CODES = ["carrier_hour", "carrier", "hour_code", "month_code", "dow_code"]
CANCEL_CODES = ["origin_month", "origin", "month_code"]
ELAPSED_CODES = ["route", "carrier", "origin", "dest"]


def model_frame(flights: DataFrame, planes: DataFrame, airports: DataFrame) -> DataFrame:
    """Current flight versions with pre-departure features and outcomes.

    Register and airport attributes are joined after a size check
    (broadcast when small). Missing numbers become -1 so that trees can split
    them apart; missing codes become the empty code.
    """
    cur = latest_per_key(flights.select(
        *NATURAL_KEY, "loaded_at", "src_file", "dow", "sched_arr_time", "tail_num", "elapsed_min",
        "sched_elapsed_min", "arr_delay", "dest", "distance", "cancelled"))
    reg = sized_broadcast(planes.select(
        "tail_num", F.when(F.col("year") > 0, F.col("year")).alias("build_year")))
    ap = sized_broadcast(airports.select("iata", "lat", "lon"))
    o = ap.select(F.col("iata").alias("origin"), F.col("lat").alias("origin_lat"),
                  F.col("lon").alias("origin_lon"))
    d = ap.select(F.col("iata").alias("dest"), F.col("lat").alias("dest_lat"),
                  F.col("lon").alias("dest_lon"))
    hour = ((F.col("sched_dep_time") - F.col("sched_dep_time") % 100) / 100).cast("int")
    df = (cur.join(reg, "tail_num", "left").join(o, "origin", "left").join(d, "dest", "left")
          .withColumn("dep_minute", clock_minutes("sched_dep_time"))
          .withColumn("arr_minute", clock_minutes("sched_arr_time"))
          .withColumn("dow", F.coalesce(F.col("dow"), iso_weekday(flight_date()))))
    codes = {
        "carrier": F.col("carrier"), "origin": F.col("origin"), "dest": F.col("dest"),
        "tail_num": F.col("tail_num"),
        "route": F.concat_ws(">", "origin", "dest"),
        "carrier_hour": F.concat_ws("@", F.col("carrier"), hour.cast("string")),
        "origin_month": F.concat_ws("@", F.col("origin"), F.col("month").cast("string")),
        "dest_hour": F.concat_ws("@", F.col("dest"), hour.cast("string")),
        "month_code": F.col("month").cast("string"),
        "dow_code": F.col("dow").cast("string"),
        "hour_code": hour.cast("string"),
    }
    out = [F.coalesce(expr, F.lit("")).alias(f"c_{name}") for name, expr in codes.items()]
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"n_{c}") for c in NUMERIC]
    return df.select(*NATURAL_KEY, "arr_delay", "elapsed_min", "cancelled", *out, *nums)


def _written_frame(spark: SparkSession, *tables: DataFrame) -> DataFrame:
    """The model frame as a table: fitting and scoring read it many times."""
    return deliver_table(spark, model_frame(*tables), "model-frame")


def code_averages(train: DataFrame, label: str, codes: list[str], smoothing: float = 20.0) -> DataFrame:
    """The average label of each value of each code, ``code, value, average``.

    A value seen n times counts n parts, the overall average ``smoothing``
    parts. The overall average itself has a null code and value.
    """
    overall = train.agg(F.avg(label).alias("overall"))
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("code"), F.col(f"c_{c}").alias("value")) for c in codes]))
    seen = train.select(label, pairs).groupBy("code", "value").agg(F.count(label).alias("n"), F.avg(label).alias("own"))
    weight = F.col("n") / (F.col("n") + smoothing)
    return (seen.crossJoin(F.broadcast(overall))
            .select("code", "value", (weight * F.col("own") + (1 - weight) * F.col("overall")).alias("average"))
            .unionByName(overall.select(F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("value"),
                                        F.col("overall").alias("average"))))


def with_code_averages(frame: DataFrame, averages: DataFrame, codes: list[str]) -> DataFrame:
    """``frame`` with the average ``t_<code>`` of each code; the overall one for unseen values.

    Values are looked up by joins, so a code may have any number of them.
    """
    overall = averages.where("code is null").first()["average"]
    for c in codes:
        own = averages.where(F.col("code") == c).select(F.col("value").alias(f"c_{c}"), F.col("average").alias(f"t_{c}"))
        frame = frame.join(sized_broadcast(own), f"c_{c}", "left").withColumn(f"t_{c}", F.coalesce(f"t_{c}", F.lit(overall)))
    return frame


def _fit_save_score(spark: SparkSession, estimator, train: DataFrame, test: DataFrame, model_dir: str,
                    codes: list[str], numeric: list[str], smoothing: float = 20.0) -> DataFrame:
    """Fit ``estimator`` on the codes' averages and the numeric inputs, save both parts of the
    model (``averages`` and ``pipeline``), and score ``test`` with what was saved."""
    code_averages(train, "label", codes, smoothing).write.parquet(f"{model_dir}/averages")
    averages = spark.read.parquet(f"{model_dir}/averages")
    inputs = [f"t_{c}" for c in codes] + [f"n_{c}" for c in numeric]
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"), estimator])
    pipeline.fit(with_code_averages(train, averages, codes).select("label", *inputs)).write().save(f"{model_dir}/pipeline")
    return PipelineModel.load(f"{model_dir}/pipeline").transform(with_code_averages(test, averages, codes))


def delay_prediction(spark: SparkSession, flights: DataFrame, planes: DataFrame,
                     airports: DataFrame, model_dir: str) -> DataFrame:
    """Probability that a 2008 flight arrives 15 or more minutes late, from a
    logistic model over encoded schedule codes, trained on 2006-2007."""
    frame = _written_frame(spark, flights, planes, airports).where(F.col("arr_delay").isNotNull())
    frame = frame.withColumn("label", (F.col("arr_delay") >= LATE).cast("double"))
    train = frame.where(F.col("year").isin(*TRAIN_YEARS))
    test = frame.where(F.col("year") == TEST_YEAR)
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=1e-4)
    scored = _fit_save_score(spark, lr, train, test, model_dir, DELAY_CODES, SCHEDULE)
    return scored.select(*NATURAL_KEY, F.col("label").cast("int").alias("late"),
                         vector_to_array("probability")[1].alias("late_prob"))


def cancellation_prediction(spark: SparkSession, flights: DataFrame, planes: DataFrame,
                            airports: DataFrame, model_dir: str) -> DataFrame:
    """Probability that a 2008 flight is cancelled, from a logistic model
    over target-encoded schedule codes, trained on 2006-2007."""
    frame = _written_frame(spark, flights, planes, airports).withColumn(
        "label", F.coalesce(cancelled_flag(), F.lit(False)).cast("double"))
    train = frame.where(F.col("year").isin(*TRAIN_YEARS))
    test = frame.where(F.col("year") == TEST_YEAR)
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=1e-4)
    # Cancellations are rare and cluster in small (origin, month) groups;
    # shrinking those encodings toward the overall rate erases that signal,
    # so they are used unsmoothed.
    scored = _fit_save_score(spark, lr, train, test, model_dir, CANCEL_CODES, [], smoothing=0.0)
    return scored.select(*NATURAL_KEY, F.col("label").cast("int").alias("cancelled"),
                         vector_to_array("probability")[1].alias("cancel_prob"))


def elapsed_time_regression(spark: SparkSession, flights: DataFrame, planes: DataFrame,
                            airports: DataFrame, model_dir: str) -> DataFrame:
    """Predicted gate-to-gate minutes of 2008 flights, from a linear model
    over the schedule (block time, distance, clock times) and encoded codes,
    trained on 2006-2007."""
    frame = _written_frame(spark, flights, planes, airports).where(F.col("elapsed_min").isNotNull())
    frame = frame.withColumn("label", F.col("elapsed_min").cast("double"))
    train = frame.where(F.col("year").isin(*TRAIN_YEARS))
    test = frame.where(F.col("year") == TEST_YEAR)
    lr = LinearRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=1e-4)
    scored = _fit_save_score(spark, lr, train, test, model_dir, ELAPSED_CODES, NUMERIC)
    return scored.select(*NATURAL_KEY, "elapsed_min", F.col("prediction").alias("predicted_min"))


def airport_delay_clusters(flights: DataFrame, k: int = 4, seed: int = 3) -> DataFrame:
    """Airports grouped by their monthly delay and cancellation profile.

    Per airport (as origin): the mean and spread over months of the monthly
    late-arrival rate and cancellation rate, standardised and clustered with
    k-means. Returns the profile and a cluster number per airport.
    """
    base = flights.where(F.col("origin").isNotNull() & (F.col("origin") != "")
                         & F.col("year").isNotNull() & F.col("month").between(1, 12))
    monthly = base.groupBy("origin", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("arr_delay") >= LATE).cast("double")).alias("late_rate"),
        F.avg(F.coalesce(cancelled_flag(), F.lit(False)).cast("double")).alias("cancel_rate"))
    prof = monthly.groupBy(F.col("origin").alias("airport")).agg(
        F.sum("flights").alias("flights"),
        F.coalesce(F.avg("late_rate"), F.lit(0.0)).alias("late_rate"),
        F.coalesce(F.stddev_pop("late_rate"), F.lit(0.0)).alias("late_rate_spread"),
        F.avg("cancel_rate").alias("cancel_rate"),
        F.coalesce(F.stddev_pop("cancel_rate"), F.lit(0.0)).alias("cancel_rate_spread"))
    cols = ["late_rate", "late_rate_spread", "cancel_rate", "cancel_rate_spread"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(prof)
    return model.transform(prof).select("airport", F.col("cluster").cast("int"), "flights", *cols)


def _tables(spark, data_dir):
    return (read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "planes"),
            read_table(spark, data_dir, "airports"))


def delay_prediction_job(spark, data_dir):
    return delay_prediction(spark, *_tables(spark, data_dir), fresh_dir(spark, "delay-model"))


def cancellation_prediction_job(spark, data_dir):
    return cancellation_prediction(spark, *_tables(spark, data_dir), fresh_dir(spark, "cancel-model"))


def elapsed_time_regression_job(spark, data_dir):
    return elapsed_time_regression(spark, *_tables(spark, data_dir), fresh_dir(spark, "elapsed-model"))


def airport_delay_clusters_job(spark, data_dir):
    return airport_delay_clusters(read_table(spark, data_dir, "flights"))

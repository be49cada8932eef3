"""Cancellation and rating predictions, trained on data before a cutoff date."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import is_one_of
from daybook.operators.joins import look_up
from daybook.plans.marketplace.reviews import CUSTOMER_PRODUCT_KEY, get_valid_reviews
from daybook.schemas import RATING_RANGE, TIME
from daybook.sources.folders import materialize, stage
from daybook.sources.tables import Source, Tables

# Pseudo-counts that shrink group means towards the global mean, limiting the effect of small
# samples. Doctors vary less than patients, and customers less than products, so they shrink more.
CANCELLATION_SMOOTHING = {"doctor": 40, "patient": 8}
RATING_SMOOTHING = {"product_id": 1.5, "customer_id": 4}

FEATURE_COLUMNS = [
    "weekday",
    "hour",
    "decade_of_life",
    "doctor_record",
    "patient_record",
]
HISTORY_BUCKET_WIDTH = 0.02
NUM_HASH_FEATURES = 512
RIDGE_PENALTY = 1e-3


def predict_cancellations(
    spark: SparkSession, source: Source, cutoff: str = "2025-04-01"
) -> DataFrame:
    """Predict the cancellation probability of each appointment on or after ``cutoff``.

    Trains a logistic regression on earlier appointments that have a status. The features are
    weekday, hour, patient age, and the patient's and doctor's historical cancellation rates.
    """
    tables = Tables(spark, source)
    is_past = F.col("appointment_date") < F.lit(cutoff).cast(TIME)
    is_cancelled = is_one_of(F.col("appointment_status"), "Cancelled").cast("double")
    visits = (
        tables["appointments"]
        .withColumns({"is_past": is_past, "label": F.when(is_past, is_cancelled)})
        .drop("appointment_status", "slot_id")
    )
    base_rate = visits.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        fallback = F.lit(0.5 if base_rate is None else base_rate).alias(
            "cancel_probability"
        )
        return visits.where(~F.col("is_past")).select("appointment_id", fallback)

    features = stage(_build_visit_features(visits, tables["patients"], base_rate))
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=FEATURE_COLUMNS, outputCol="features"
    )
    # The features have low cardinality, so grouping identical rows bounds the training set size.
    training_data = (
        features.dropna(subset="label").groupBy("label", *FEATURE_COLUMNS).count()
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3, weightCol="count"
    ).fit(materialize(hasher.transform(training_data)))
    predictions = model.transform(hasher.transform(features.where(~F.col("is_past"))))
    return predictions.select(
        "appointment_id", F.col("prediction").alias("cancel_probability")
    )


def _build_visit_features(
    visits: DataFrame, patients: DataFrame, base_rate: float
) -> DataFrame:
    """Compute the ``FEATURE_COLUMNS`` for each visit.

    The ``*_record`` columns are leave-one-out target encodings: the patient's or doctor's smoothed
    cancellation rate minus ``base_rate``. Excluding the visit's own label avoids target leakage.
    """
    residual = F.col("label") - base_rate
    has_label = F.col("label").isNotNull().cast("int")

    def aggregate_history(entity: str) -> DataFrame:
        aggregates = F.sum(residual).alias(f"{entity}_excess"), F.count("label").alias(
            f"{entity}_visits"
        )
        return visits.groupBy(f"{entity}_id").agg(*aggregates)

    def target_encode(entity: str) -> Column:
        smoothed_count = (
            F.col(f"{entity}_visits") - has_label + CANCELLATION_SMOOTHING[entity]
        )
        mean = (
            F.zeroifnull(f"{entity}_excess") - F.zeroifnull(residual)
        ) / smoothed_count
        return (F.rint(mean / HISTORY_BUCKET_WIDTH) * HISTORY_BUCKET_WIDTH).alias(
            f"{entity}_record"
        )

    patient_stats = aggregate_history("patient").join(
        patients.select("patient_id", "dob"), "patient_id", "left"
    )
    visit_date = F.col("appointment_date").cast("date")
    return look_up(
        look_up(visits, patient_stats, "patient_id"),
        aggregate_history("doctor"),
        "doctor_id",
    ).select(
        "appointment_id",
        "is_past",
        "label",
        F.dayofweek(visit_date).cast("string").alias("weekday"),
        F.hour("appointment_date").cast("string").alias("hour"),
        F.floor(F.datediff(visit_date, "dob") / 3652.5)
        .cast("string")
        .alias("decade_of_life"),
        target_encode("doctor"),
        target_encode("patient"),
    )


def _smoothed_mean(value: Column, smoothing: float) -> Column:
    """Return an aggregate mean, shrunk towards zero by a pseudo-count of ``smoothing``."""
    return F.zeroifnull(F.sum(value)) / (F.count(value) + smoothing)


def predict_ratings(
    spark: SparkSession, source: Source, cutoff: str = "2025-04-01"
) -> DataFrame:
    """Predict the rating of each buyer's review on or after ``cutoff``, using earlier ratings.

    The prediction is the global mean plus a product bias, plus a customer bias fitted on the
    remaining residuals. Unseen products and customers have zero bias.
    """
    is_past = F.col("called_at") < F.lit(cutoff).cast(TIME)
    reviews = materialize(
        get_valid_reviews(Tables(spark, source)).select(
            "seq",
            *CUSTOMER_PRODUCT_KEY,
            is_past.alias("is_past"),
            F.when(is_past, F.col("rating")).alias("known"),
        )
    )
    min_rating, max_rating = map(float, RATING_RANGE)
    global_mean = (
        reviews.agg(F.avg("known")).first()[0] or (min_rating + max_rating) / 2
    )
    estimates = reviews.withColumn("estimate", F.lit(global_mean))
    for key, smoothing in RATING_SMOOTHING.items():
        bias = _smoothed_mean(F.col("known") - F.col("estimate"), smoothing).alias(
            "effect"
        )
        estimates = (
            look_up(estimates, estimates.groupBy(key).agg(bias), key)
            .withColumn("estimate", F.col("estimate") + F.col("effect"))
            .drop("effect")
        )
    clipped_rating = F.least(
        F.greatest("estimate", F.lit(min_rating)), F.lit(max_rating)
    )
    predictions = estimates.where(~F.col("is_past"))
    return predictions.select(
        "seq", *CUSTOMER_PRODUCT_KEY, clipped_rating.alias("predicted_rating")
    )

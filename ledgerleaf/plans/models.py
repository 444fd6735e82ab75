"""Machine learning jobs. Each model has a fixed size, independent of the input row count."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    asinh,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    log2,
    lower,
    trim,
    upper,
    var_pop,
    when,
)

from ledgerleaf.functions.dates import ordinal_to_date
from ledgerleaf.operators.skew import limit_scan_partitions
from ledgerleaf.operators.statements import filter_period
from ledgerleaf.plans.defaults import CYCLE_END, CYCLE_START
from ledgerleaf.sources.schemas import LEDGER_KEY
from ledgerleaf.sources.tables import Tables, read_table
from ledgerleaf.workspace import materialize, materialize_with_metrics

# Income band, education, home ownership and customer type. Codes and labels are both included for
# redundancy.
_SCORE_CATEGORICAL_FEATURES = (
    "kode_penghasilan_per_bulan",
    "penghasilan_per_bulan",
    "kode_pendidikan",
    "pendidikan",
    "status_kepemilikan_tempat_tinggal",
    "tipe_nasabah",
)
_SCORE_HASH_BUCKETS = 1024
# Job tenure in years and number of dependants, each with the scale above which asinh dampens it.
_SCORE_NUMERIC_FEATURES = {"lama_bekerja_tahun": 30, "jumlah_tanggungan": 10}
FALLBACK_SCORE = 0.0

TRANSACTION_CODES = range(1, 10)


def customer_score_model(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict a credit score for every customer using ridge regression on demographic features.

    Scored customers whose ``cifno`` ends in 0 or 5 are held out as ``TEST``, other scored customers
    are ``TRAIN`` and the rest ``UNSCORED``. Columns derived from the score are excluded.
    Categorical features are hashed to support any cardinality. If there are no ``TRAIN`` rows,
    every customer gets ``FALLBACK_SCORE``.
    """
    split = (
        when(col("score").isNull(), "UNSCORED")
        .when(col("cifno").rlike(r"[05]\z"), "TEST")
        .otherwise("TRAIN")
    )
    categories = [
        concat_ws("=", lit(name), upper(trim(name)))
        for name in _SCORE_CATEGORICAL_FEATURES
    ]
    null_indicators = [
        when(col(name).isNull(), name) for name in _SCORE_NUMERIC_FEATURES
    ]
    customers = read_table(spark, tables, "demography").select(
        "cifno",
        split.alias("row_role"),
        col("score").alias("label"),
        array_compact(array(*categories, *null_indicators)).alias("traits"),
        *(
            asinh(coalesce(name, lit(0)) / scale).alias(name)
            for name, scale in _SCORE_NUMERIC_FEATURES.items()
        ),
    )
    training = customers.filter(col("row_role") == "TRAIN")
    if training.isEmpty():
        return customers.select(
            "cifno", "row_role", lit(FALLBACK_SCORE).alias("predicted_score")
        )
    stages = [
        HashingTF(
            inputCol="traits", outputCol="trait_flags", numFeatures=_SCORE_HASH_BUCKETS
        ),
        VectorAssembler(
            inputCols=["trait_flags", *_SCORE_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(
            solver="normal", regParam=1.0, predictionCol="predicted_score"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(training)
        .transform(customers)
        .select("cifno", "row_role", "predicted_score")
    )


def _with_features(postings: DataFrame) -> DataFrame:
    """Add feature tokens in the ``clues`` column.

    The tokens are the remark's words, plus feature crosses of the sign with the first word, the
    first two words, and the amount's magnitude and roundness.
    """
    words = F.split(lower(trim(coalesce("trremk", lit("")))), " ")
    amount = F.abs(col("amt").cast("double"))
    roundness = sum((amount % unit == 0).cast("int") for unit in (1, 100, 1000, 50_000))
    feature_parts = {
        "opening": [F.slice("words", 1, 1)],
        "phrase": [F.slice("words", 1, 2)],
        "amount": [floor(log2(amount + 1)), roundness],
    }
    crosses = array(
        *(
            concat_ws(" ", lit(name), "glsign", *parts)
            for name, parts in feature_parts.items()
        )
    )
    return postings.withColumn("words", words).withColumn(
        "clues", array_union("words", crosses)
    )


def transaction_code_model(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict each posting's transaction code using naive Bayes on its remark, sign and amount.

    Coded postings whose ``seq_numb`` is divisible by 5 are held out as ``TEST``, other coded
    postings are ``TRAIN`` and the rest ``UNCODED``.
    """
    split = (
        when(col("trancd").isNull(), "UNCODED")
        .when(col("seq_numb") % 5 == 0, "TEST")
        .otherwise("TRAIN")
    )
    postings = read_table(spark, tables, "ledger").select(
        *LEDGER_KEY, split.alias("row_role"), "trancd", "trremk", "glsign", "amt"
    )
    is_training = col("row_role") == "TRAIN"
    indexer = StringIndexer(inputCol="trancd", outputCol="label").fit(
        postings.filter(is_training)
    )
    if not indexer.labels:
        return postings.select(
            *LEDGER_KEY, "row_role", lit(None).cast("int").alias("predicted_trancd")
        )

    hasher = HashingTF(inputCol="clues", outputCol="features", numFeatures=2**15)
    featurized = hasher.transform(_with_features(postings))
    classifier = NaiveBayes(smoothing=0.3, rawPredictionCol="", probabilityCol="")
    model = classifier.fit(
        indexer.transform(limit_scan_partitions(featurized.filter(is_training)))
    )
    predicted_code = lit([int(label) for label in indexer.labels])[
        col("prediction").cast("int")
    ]
    return model.transform(featurized).select(
        *LEDGER_KEY, "row_role", predicted_code.alias("predicted_trancd")
    )


def account_segments(
    spark: SparkSession,
    tables: Tables,
    segments: int = 5,
    max_unexplained: float = 0.55,
    attempts: int = 4,
) -> DataFrame:
    """Cluster accounts by the distribution of transaction codes in their postings.

    K-means can converge to a poor local optimum. If the unexplained variance ratio exceeds
    ``max_unexplained``, other seeds are tried, up to ``attempts`` runs in total, and the
    lowest-cost model is used.
    """
    code = col("trancd")
    shares = {
        f"share_{value}": count_if(code == value) / count("*")
        for value in TRANSACTION_CODES
    }
    profiles, metrics = materialize_with_metrics(
        read_table(spark, tables, "ledger")
        .filter(code.between(min(TRANSACTION_CODES), max(TRANSACTION_CODES)))
        .groupBy("tracct")
        .agg(
            count("*").alias("posting_count"),
            *(share.alias(name) for name, share in shares.items()),
        ),
        squares=sum(map(var_pop, shares)) * count("*"),
    )
    if not metrics["squares"]:
        return profiles.select("tracct", "posting_count", lit(0).alias("segment_no"))

    featurized = profiles.withColumn("features", array_to_vector(array(*shares)))
    # Spark's k-means fails unless initialization finds k distinct points, at least one per step.
    k = profiles.select(*shares).distinct().limit(segments).count()
    kmeans = KMeans(k=k, initSteps=k, tol=1e-3, predictionCol="segment_no")
    models_by_cost = {}
    for seed in range(attempts):
        model = kmeans.setSeed(seed).fit(featurized)
        models_by_cost[model.summary.trainingCost] = model
        if min(models_by_cost) <= max_unexplained * metrics["squares"]:
            break
    return (
        models_by_cost[min(models_by_cost)]
        .transform(featurized)
        .select("tracct", "posting_count", "segment_no")
    )


def posting_volume_forecast(
    spark: SparkSession,
    tables: Tables,
    start: date = CYCLE_START,
    end: date = CYCLE_END,
    horizon_days: int = 14,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Return daily forecast and actual posting counts per branch for the last ``horizon_days``.

    The horizon ends on ``end``. The forecast is the bank-wide average volume for the weekday times
    the branch's share. Both are estimated only from days before the horizon, with exponentially
    decaying weights. Pooling weekly seasonality avoids overfitting to noise in small branches.
    """
    cutoff = end - timedelta(days=horizon_days)
    postings = filter_period(read_table(spark, tables, "ledger"), start, end)
    volumes = materialize(
        postings.groupBy("trbr", "trdate")
        .agg(count("*").alias("actual_count"))
        .select("trbr", ordinal_to_date(col("trdate")).alias("day"), "actual_count")
        .dropna()
    )
    weight = F.pow(0.5, datediff(lit(cutoff), "day") / half_life_days)
    weighted_sum = F.sum(col("actual_count") * weight)
    weekday = F.weekday("day").alias("weekday")
    training = volumes.filter(col("day") <= cutoff)

    # Sum the weights over the full calendar so that days without postings count as zero volume.
    calendar = spark.range((cutoff - start).days + 1).select(
        date_add(lit(start), col("id").cast("int")).alias("day")
    )
    weekday_totals = (
        training.groupBy(weekday)
        .agg(weighted_sum.alias("volume"))
        .join(calendar.groupBy(weekday).agg(F.sum(weight).alias("days")), "weekday")
    )
    branch_totals = training.groupBy("trbr").agg(weighted_sum.alias("branch_volume"))
    share = col("branch_volume") / training.agg(weighted_sum).scalar()
    forecast = coalesce(share * col("volume") / col("days"), lit(0.0))
    forecast_dates = [
        cutoff + timedelta(days=offset + 1) for offset in range(horizon_days)
    ]
    return (
        branch_totals.withColumn("day", explode(lit(forecast_dates)))
        .join(volumes, ["trbr", "day"], "left")
        .select("*", weekday)
        .join(broadcast(weekday_totals), "weekday", "left")  # At most seven rows.
        .select(
            "trbr",
            col("day").alias("forecast_date"),
            coalesce("actual_count", lit(0)).alias("actual_count"),
            forecast.alias("predicted_count"),
        )
    )

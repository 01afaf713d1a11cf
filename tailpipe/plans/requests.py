"""Jobs over prediction requests: defaults, validation, encoding and scoring."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.features import feature_columns, is_finite, trainable
from tailpipe.functions.formatting import format_fixed
from tailpipe.operators.models import LinearModel, usable_versions
from tailpipe.operators.scoring import predict, predict_from_arrays
from tailpipe.schema import FEATURES, FUEL_LETTERS, LABEL, REQUEST_DEFAULTS, REQUEST_INPUTS
from tailpipe.session import job_folder
from tailpipe.sources import tables

# Model rows joined to requests are model-sized; above this many versions the
# join is left to a shuffle instead of a broadcast.
MAX_BROADCAST_VERSIONS = 100_000

MODEL_COLUMNS = ["seq", "weights", "intercept", "means", "scales"]


def with_defaults(requests: DataFrame) -> DataFrame:
    """Unset (null) inputs take the form's defaults; NaN, empty and blank text are kept."""
    filled = [
        F.coalesce(F.col(c), F.lit(REQUEST_DEFAULTS[c]).cast(requests.schema[c].dataType)).alias(c)
        for c in REQUEST_INPUTS
    ]
    n_defaulted = sum(F.col(c).isNull().cast("int") for c in REQUEST_INPUTS)
    others = [c for c in requests.columns if c not in REQUEST_INPUTS]
    return requests.select(*others, *filled, n_defaulted.cast("int").alias("n_defaulted"))


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with unset inputs filled by the form's defaults."""
    return with_defaults(tables.prediction_requests(spark, data_dir)).select(
        "request_id", *REQUEST_INPUTS, "n_defaulted"
    )


def violations(numeric_nonneg=("engine_size",), consumption=("fuel_city", "fuel_hwy", "fuel_comb")) -> Column:
    """Names of broken input rules, in input order (on defaulted inputs)."""

    def nonneg(c: str) -> Column:
        return F.when(~is_finite(c) | (F.col(c) < 0), F.lit(c))

    return F.array_compact(
        F.array(
            nonneg("engine_size"),
            F.when(F.col("cylinders") < 1, F.lit("cylinders")),
            nonneg("fuel_city"),
            nonneg("fuel_hwy"),
            nonneg("fuel_comb"),
            F.when(~F.col("fuel_type").isin(*FUEL_LETTERS), F.lit("fuel_type")),
        )
    )


def checked_requests(requests: DataFrame) -> DataFrame:
    """Defaulted requests with ``violations`` and ``valid``."""
    return (
        with_defaults(requests)
        .withColumn("violations", violations())
        .withColumn("valid", F.size("violations") == 0)
    )


def validate(requests: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Violations and validity per request; invalid ones also written when a folder is given."""
    checked = checked_requests(requests)
    if quarantine_dir is not None:
        checked.filter(~F.col("valid")).write.mode("errorifexists").parquet(quarantine_dir)
    return checked.select("request_id", "violations", "valid")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken input rules of every request; invalid ones written to a quarantine."""
    out = job_folder(spark, "validate_requests") + "/quarantine"
    return validate(tables.prediction_requests(spark, data_dir), out)


def feature_vector() -> Column:
    """Ten doubles: the five measurements, then one-hot flags for D, E, N, X, Z."""
    flags = [F.when(F.col("fuel_type") == F.lit(letter), 1.0).otherwise(0.0) for letter in FUEL_LETTERS]
    return F.array(
        F.col("engine_size").cast("double"),
        F.col("cylinders").cast("double"),
        F.col("fuel_city").cast("double"),
        F.col("fuel_hwy").cast("double"),
        F.col("fuel_comb").cast("double"),
        *flags,
    )


def encode_requests(requests: DataFrame) -> DataFrame:
    """Feature vectors of the valid requests."""
    return checked_requests(requests).filter("valid").select("request_id", feature_vector().alias("features"))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests as the ten-element feature vector the model expects."""
    return encode_requests(tables.prediction_requests(spark, data_dir))


def _model_table(versions: DataFrame) -> DataFrame:
    models = usable_versions(versions).select(*[F.col(c).alias(f"m_{c}") for c in MODEL_COLUMNS])
    n = models.count()
    return F.broadcast(models) if n <= MAX_BROADCAST_VERSIONS else models


def _scored(joined: DataFrame, model_required: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    has_model = F.col("m_seq").isNotNull()
    valid = F.col("valid") & has_model if model_required else F.col("valid")
    pred = predict_from_arrays(
        F.col("m_weights"), F.col("m_intercept"), F.col("features"), F.col("m_means"), F.col("m_scales")
    )
    return joined.select(
        "request_id",
        F.col("m_seq").alias("model_seq"),
        valid.alias("valid"),
        F.when(F.col("valid") & has_model, pred).alias("prediction"),
        *keep,
    ).withColumn("prediction_text", F.concat(format_fixed(F.col("prediction"), 2), F.lit(" g/km")))


def score(requests: DataFrame, versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score requests with their pinned version, else the latest usable version.

    A pinned version that is missing, uncommitted or without weights leaves
    the request invalid with a null model_seq.  ``keep`` names request
    columns (after defaults) to carry through.
    """
    latest = usable_versions(versions).agg(F.max("seq").alias("latest_seq")).first()["latest_seq"]
    checked = checked_requests(requests).select(
        "request_id",
        "received_at",
        "fuel_type",
        "valid",
        feature_vector().alias("features"),
        F.coalesce(F.col("pinned_seq"), F.lit(latest).cast("long")).alias("want_seq"),
    )
    models = _model_table(versions)
    joined = checked.join(models, checked["want_seq"] == models["m_seq"], "left")
    return _scored(joined, keep=keep)


def score_with_model(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Defaulted requests with ``features`` and the ``prediction`` of one model, null when they are invalid."""
    checked = checked_requests(requests).withColumn("features", feature_vector())
    values = [F.get("features", F.lit(i)) for i in range(len(FEATURES))]
    return checked.withColumn("prediction", F.when(F.col("valid"), predict(model, values)))


def score_and_write(requests: DataFrame, versions: DataFrame, out_dir: str) -> DataFrame:
    """Score requests, write the scores and return them as written."""
    score(requests, versions).write.mode("errorifexists").parquet(out_dir)
    return requests.sparkSession.read.parquet(out_dir)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with their pinned or the latest model and write the scores."""
    out = job_folder(spark, "score_requests") + "/scores"
    return score_and_write(tables.prediction_requests(spark, data_dir), tables.model_versions(spark, data_dir), out)


def score_as_of(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Score each request with the version live when it arrived (pins ignored).

    Live means the greatest committed_at at or before received_at, ties to the
    highest seq.  The distinct commit instants (model-sized) become bucket
    boundaries, so each request finds its version by a binary search in the
    JVM and an equi-join on the bucket index, with no range join; the
    version table is broadcast only up to ``MAX_BROADCAST_VERSIONS`` rows.
    """
    usable = usable_versions(versions)
    per_instant = (
        usable.groupBy("committed_at")
        .agg(F.max("seq").alias("seq"))
        .orderBy("committed_at")
        .select(F.unix_micros("committed_at").alias("at_us"), "seq")
        .collect()
    )
    checked = checked_requests(requests).select(
        "request_id",
        "valid",
        feature_vector().alias("features"),
        F.unix_micros("received_at").cast("double").alias("_at"),
    )
    if not per_instant:
        joined = checked.select("*", *[F.lit(None).cast(usable.schema[c].dataType).alias(f"m_{c}") for c in MODEL_COLUMNS])
        return _scored(joined, model_required=False)
    splits = [float("-inf")] + [float(r["at_us"]) for r in per_instant] + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_at", outputCol="_bucket").transform(checked)
    spark = requests.sparkSession
    index = spark.createDataFrame([(i + 1, r["seq"]) for i, r in enumerate(per_instant)], "bucket int, want_seq long")
    models = usable.select(*[F.col(c).alias(f"m_{c}") for c in MODEL_COLUMNS])
    live = index.join(models, index["want_seq"] == models["m_seq"]).drop("want_seq")
    if len(per_instant) <= MAX_BROADCAST_VERSIONS:
        live = F.broadcast(live)
    joined = bucketed.join(live, bucketed["_bucket"].cast("int") == live["bucket"], "left")
    return _scored(joined, model_required=False)


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model that was live when it arrived."""
    return score_as_of(tables.prediction_requests(spark, data_dir), tables.model_versions(spark, data_dir))


def compare_with_recorded(requests: DataFrame, versions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each valid request's prediction next to the recorded emissions of vehicles with the same ten features.

    The vehicles are first reduced to one row per combination of features, so a
    vehicle that a third of all rows repeat meets the requests once.  Inputs
    that many requests share make a hot key on one side of the join only, which
    adaptive execution splits.
    """
    values = [F.get("features", F.lit(i)) for i in range(len(FEATURES))]
    scored = score(requests, versions, keep=("features",)).filter("valid")
    # As numbers, so that 0.0 and -0.0 are the same.
    scored = scored.select("request_id", "model_seq", "prediction", *[(v + F.lit(0.0)).alias(c) for v, c in zip(values, FEATURES)])
    known = vehicles.filter(trainable()).select(*[(v + F.lit(0.0)).alias(c) for v, c in zip(feature_columns(), FEATURES)], LABEL)
    known = known.groupBy(*FEATURES).agg(F.count("*").alias("vehicles"), F.avg(LABEL).alias("recorded"))
    return scored.join(known, FEATURES, "left").select(
        "request_id",
        "model_seq",
        "prediction",
        F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
        "recorded",
        (F.col("prediction") - F.col("recorded")).alias("error"),
    )


def served_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions against the recorded emissions of vehicles with the same attributes."""
    return compare_with_recorded(
        tables.prediction_requests(spark, data_dir), tables.model_versions(spark, data_dir), tables.vehicle_rows(spark, data_dir)
    )


def summarise_daily(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per UTC day and fuel type: requests, and mean/min/max prediction of the valid ones.

    Invalid requests of a day form one group with a null fuel type.
    """
    scored = score(requests, versions, keep=("received_at", "fuel_type"))
    return scored.groupBy(
        F.to_date("received_at").alias("day"),
        F.when(F.col("valid"), F.col("fuel_type")).alias("fuel_type"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("prediction").alias("mean_prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
    )


def prediction_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and fuel type: requests, and mean, min and max prediction of valid ones."""
    return summarise_daily(tables.prediction_requests(spark, data_dir), tables.model_versions(spark, data_dir))


def count_violations_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and broken rule: requests breaking it, next to all requests of that day.

    One aggregation over the requests: each rule is a conditional count, and
    the per-day row is unpivoted afterwards.
    """
    checked = checked_requests(requests).select(F.to_date("received_at").alias("day"), "violations")
    per_day = checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("day_requests"),
        *[F.count_if(F.array_contains("violations", rule)).alias(f"r_{rule}") for rule in REQUEST_INPUTS],
    )
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"r_{rule}").alias("requests")) for rule in REQUEST_INPUTS])
    return (
        per_day.select("day", "day_requests", F.explode(rules).alias("r"))
        .select("day", "r.rule", "r.requests", "day_requests")
        .filter(F.col("requests") > 0)
    )


def request_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and rule: requests breaking it, next to all requests of the day."""
    return count_violations_daily(tables.prediction_requests(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

_DEFAULTED_SQL = """
SELECT request_id, received_at, pinned_seq,
       coalesce(engine_size, 1.5) AS engine_size, coalesce(cylinders, 4) AS cylinders,
       coalesce(fuel_city, 8.0) AS fuel_city, coalesce(fuel_hwy, 6.0) AS fuel_hwy,
       coalesce(fuel_comb, 7.0) AS fuel_comb, coalesce(fuel_type, 'D') AS fuel_type,
       CAST((engine_size IS NULL)::INT + (cylinders IS NULL)::INT + (fuel_city IS NULL)::INT + (fuel_hwy IS NULL)::INT
            + (fuel_comb IS NULL)::INT + (fuel_type IS NULL)::INT AS INT) AS n_defaulted
FROM prediction_requests
"""

_CHECKED_SQL = f"""
SELECT *, list_filter([
    CASE WHEN NOT isfinite(engine_size) OR engine_size < 0 THEN 'engine_size' END,
    CASE WHEN cylinders < 1 THEN 'cylinders' END,
    CASE WHEN NOT isfinite(fuel_city) OR fuel_city < 0 THEN 'fuel_city' END,
    CASE WHEN NOT isfinite(fuel_hwy) OR fuel_hwy < 0 THEN 'fuel_hwy' END,
    CASE WHEN NOT isfinite(fuel_comb) OR fuel_comb < 0 THEN 'fuel_comb' END,
    CASE WHEN fuel_type NOT IN ('D', 'E', 'N', 'X', 'Z') THEN 'fuel_type' END], lambda x: x IS NOT NULL) AS violations
FROM ({_DEFAULTED_SQL})
"""

REQUEST_DEFAULTS_SQL = f"""
SELECT request_id, engine_size, cylinders, fuel_city, fuel_hwy, fuel_comb, fuel_type, n_defaulted
FROM ({_DEFAULTED_SQL})
"""

VALIDATE_SQL = f"SELECT request_id, violations, len(violations) = 0 AS valid FROM ({_CHECKED_SQL})"

VIOLATIONS_DAILY_SQL = f"""
WITH c AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, violations FROM ({_CHECKED_SQL})),
d AS (SELECT day, count(*) AS day_requests FROM c GROUP BY day)
SELECT r.day, r.rule, count(*) AS requests, any_value(d.day_requests) AS day_requests
FROM (SELECT day, unnest(violations) AS rule FROM c) r JOIN d ON r.day = d.day
GROUP BY r.day, r.rule
"""

_SCORED_SQL = f"""
WITH c AS (SELECT * FROM ({_CHECKED_SQL})),
latest AS (SELECT max(seq) AS s FROM model_versions WHERE committed AND weights IS NOT NULL),
m AS (SELECT * FROM model_versions WHERE committed AND weights IS NOT NULL),
j AS (SELECT c.*, m.seq AS model_seq, m.weights, m.intercept, m.means, m.scales
      FROM c CROSS JOIN latest LEFT JOIN m ON m.seq = coalesce(c.pinned_seq, latest.s)),
p AS (SELECT *, len(violations) = 0 AND model_seq IS NOT NULL AS ok,
        list_sum(list_transform(range(1, 11), lambda i: weights[i] *
          CASE WHEN means IS NULL OR scales IS NULL
               THEN [engine_size, cylinders, fuel_city, fuel_hwy, fuel_comb,
                     (fuel_type = 'D')::DOUBLE, (fuel_type = 'E')::DOUBLE, (fuel_type = 'N')::DOUBLE,
                     (fuel_type = 'X')::DOUBLE, (fuel_type = 'Z')::DOUBLE][i]
               ELSE ([engine_size, cylinders, fuel_city, fuel_hwy, fuel_comb,
                     (fuel_type = 'D')::DOUBLE, (fuel_type = 'E')::DOUBLE, (fuel_type = 'N')::DOUBLE,
                     (fuel_type = 'X')::DOUBLE, (fuel_type = 'Z')::DOUBLE][i] - means[i]) / scales[i] END))
          + intercept AS raw_prediction
      FROM j)
SELECT request_id, received_at, fuel_type, model_seq, ok AS valid, CASE WHEN ok THEN raw_prediction END AS prediction
FROM p
"""

SCORE_SQL = f"""
SELECT request_id, model_seq, valid, prediction,
       CASE WHEN valid THEN printf('%.2f g/km', prediction) END AS prediction_text
FROM ({_SCORED_SQL})
"""

SUMMARISE_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, CASE WHEN valid THEN fuel_type END AS fuel_type, count(*) AS requests,
       avg(prediction) AS mean_prediction, min(prediction) AS min_prediction, max(prediction) AS max_prediction
FROM ({_SCORED_SQL}) GROUP BY ALL
"""

ENCODE_REQUESTS_SQL = f"""
SELECT request_id,
       [engine_size, CAST(cylinders AS DOUBLE), fuel_city, fuel_hwy, fuel_comb,
        (fuel_type = 'D')::DOUBLE, (fuel_type = 'E')::DOUBLE, (fuel_type = 'N')::DOUBLE,
        (fuel_type = 'X')::DOUBLE, (fuel_type = 'Z')::DOUBLE] AS features
FROM ({_CHECKED_SQL}) WHERE len(violations) = 0
"""

SCORE_AS_OF_SQL = f"""
WITH c AS (SELECT * FROM ({_CHECKED_SQL})),
inst AS (SELECT committed_at, max(seq) AS seq FROM model_versions
         WHERE committed AND weights IS NOT NULL GROUP BY committed_at),
m AS (SELECT * FROM model_versions WHERE committed AND weights IS NOT NULL),
j AS (SELECT c.*, inst.seq AS model_seq FROM c ASOF LEFT JOIN inst ON c.received_at >= inst.committed_at),
p AS (SELECT j.*, len(j.violations) = 0 AS ok, m.intercept +
        list_sum(list_transform(range(1, 11), lambda i: m.weights[i] *
          CASE WHEN m.means IS NULL OR m.scales IS NULL
               THEN [engine_size, cylinders, fuel_city, fuel_hwy, fuel_comb,
                     (fuel_type = 'D')::DOUBLE, (fuel_type = 'E')::DOUBLE, (fuel_type = 'N')::DOUBLE,
                     (fuel_type = 'X')::DOUBLE, (fuel_type = 'Z')::DOUBLE][i]
               ELSE ([engine_size, cylinders, fuel_city, fuel_hwy, fuel_comb,
                     (fuel_type = 'D')::DOUBLE, (fuel_type = 'E')::DOUBLE, (fuel_type = 'N')::DOUBLE,
                     (fuel_type = 'X')::DOUBLE, (fuel_type = 'Z')::DOUBLE][i] - m.means[i]) / m.scales[i] END))
        AS raw_prediction
      FROM j LEFT JOIN m ON m.seq = j.model_seq)
SELECT request_id, model_seq, ok AS valid,
       CASE WHEN ok AND model_seq IS NOT NULL THEN raw_prediction END AS prediction,
       CASE WHEN ok AND model_seq IS NOT NULL THEN printf('%.2f g/km', raw_prediction) END AS prediction_text
FROM p
"""

"""Battery-health jobs: train, publish and use the model that scores readings.

Models are kept in a lasting store (``sources.models``). The store of a table folder lies below the
session's lasting folder, under a name derived from the training table's path, size and modification
time: any application finds the published model there without training, and a changed training table
starts a new store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import health, reads
from voltaic.plans.uploads import ingest
from voltaic.schemas import FEATURES, READINGS, TARGET
from voltaic.session import lasting_dir, new_run_dir
from voltaic.sources.models import ModelStore
from voltaic.sources.sinks import write_table
from voltaic.sources.tables import FleetTables


def model_store(spark: SparkSession, base_dir: str) -> ModelStore:
    """The store of models trained on this folder's health samples (as they are now)."""
    samples_path = FleetTables(spark, base_dir).path("health_samples")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(samples_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stamp = f"{fs.makeQualified(path).toString()}|{fs.getContentSummary(path).getLength()}|{fs.getFileStatus(path).getModificationTime()}"
    return ModelStore(spark, f"{lasting_dir(spark)}/voltaic/models/health-{hashlib.sha256(stamp.encode()).hexdigest()[:16]}")


def train_and_publish(samples: DataFrame, store: ModelStore) -> DataFrame:
    """Train on ``samples``, publish the bundle, and report counts and hold-out metrics."""
    result = health.train_health_model(samples)
    store.publish(store.add(result.bundle))
    m = result.bundle.metrics
    return samples.sparkSession.createDataFrame(
        [(result.n_rows, result.n_dropped, result.n_train, result.n_test, health.NUM_TREES,
          m.get("mae"), m.get("r2"))],
        "n_rows bigint, n_dropped bigint, n_train bigint, n_test bigint, num_trees int, mae double, r2 double")


def publish_if_better(store: ModelStore, train: DataFrame, test: DataFrame, num_trees: int = health.NUM_TREES) -> int:
    """Train a new version and publish it if its error on ``test`` is below that of the published one.

    Both models are measured on the same rows, none of which may be in ``train``. The first version is
    published at once. Returns the new version's number.
    """
    bundle = health.fit_bundle(train, test, train.count(), num_trees)
    version, published = store.add(bundle), store.published()
    if published is not None:
        scored = store.load(published).predict(test, "prediction")
        error = health.regression_metrics(scored, TARGET, "prediction").first()["mae"]
    if published is None or bundle.metrics["mae"] < error:
        store.publish(version)
    return version


def compare_versions(store: ModelStore, test: DataFrame) -> DataFrame:
    """Training rows, error on ``test`` and publication of every version in the store."""
    rows = []
    for version in store.versions():
        bundle = store.load(version)
        m = health.regression_metrics(bundle.predict(test, "prediction"), TARGET, "prediction").first()
        rows.append((version, bundle.info["n_train"], m["n"], m["mae"], m["r2"], version == store.published()))
    return store.spark.createDataFrame(rows, "version int, n_train bigint, n_test bigint, mae double, r2 double, published boolean")


# Bundles already loaded in this process, by (Spark application, bundle folder).
_LOADED: dict[tuple[str, str], health.HealthBundle] = {}
_KEEP_LOADED = 4


def saved_bundle(spark: SparkSession, base_dir: str) -> health.HealthBundle:
    """The published model for this folder's health samples; only the very first use trains it."""
    store = model_store(spark, base_dir)
    version = store.published()
    if version is None:
        train_and_publish(FleetTables(spark, base_dir).health_samples, store)
        version = store.published()
    key = (spark.sparkContext.applicationId, store.folder(version))
    if key not in _LOADED:
        while len(_LOADED) >= _KEEP_LOADED:
            _LOADED.pop(next(iter(_LOADED)))
        _LOADED[key] = store.load(version)
    return _LOADED[key]


SELECT_FEATURES_SQL = """
SELECT id, CAST(battery_percentage AS DOUBLE) AS battery_percentage, CAST(voltage_v AS DOUBLE) AS voltage_v,
       CAST(current_a AS DOUBLE) AS current_a, CAST(speed_kph AS DOUBLE) AS speed_kph,
       CAST(motor_temperature_c AS DOUBLE) AS motor_temperature_c,
       CAST(ambient_temperature_c AS DOUBLE) AS ambient_temperature_c, CAST(distance_km AS DOUBLE) AS distance_km
FROM telemetry
"""


def select_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's seven features of every stored reading, as doubles in fixed order."""
    return health.select_features(FleetTables(spark, base_dir).telemetry)


def split_train_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete health samples with their seeded, exactly sized train/test label."""
    samples = FleetTables(spark, base_dir).health_samples
    return health.split_train_test(samples).select("id", *FEATURES, TARGET, "split")


def standardize_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features scaled with training-side mean and population deviation."""
    samples = FleetTables(spark, base_dir).health_samples
    return health.standardize_features(health.split_train_test(samples))


def predict_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every stored reading with the saved bundle."""
    bundle = saved_bundle(spark, base_dir)
    telemetry = FleetTables(spark, base_dir).telemetry
    scored = bundle.predict(telemetry.select("id", "vehicle_id", "recorded_at",
                                             *[F.col(c).cast("double").alias(c) for c in READINGS]))
    return scored.select("id", "vehicle_id", "recorded_at", "predicted_health")


def predict_latest_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each reachable vehicle's newest reading."""
    t = FleetTables(spark, base_dir)
    bundle = saved_bundle(spark, base_dir)
    latest = reads.recent_telemetry(t.telemetry, t.users, t.vehicles, limit=1)
    return bundle.predict(latest).select("user_id", "vehicle_id", F.col("id").alias("reading_id"),
                                         "recorded_at", "predicted_health")


def vehicle_list_with_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vehicle list, each vehicle with its newest reading time and predicted health."""
    t = FleetTables(spark, base_dir)
    listed = reads.list_vehicles(t.users, t.vehicles).select(
        "user_id", "rank", F.col("id").alias("vehicle_id"), "vin")
    latest = predict_latest_health_job(spark, base_dir).select(
        "vehicle_id", "reading_id", F.col("recorded_at").alias("latest_recorded_at"), "predicted_health")
    return listed.join(latest, "vehicle_id", "left").select(
        "user_id", "rank", "vehicle_id", "vin", "reading_id", "latest_recorded_at", "predicted_health")


def evaluate_saved_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the bundle and recompute its hold-out metrics."""
    bundle = saved_bundle(spark, base_dir)
    return health.evaluate_bundle(bundle, FleetTables(spark, base_dir).health_samples)


def save_load_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, save, reload in a new session, and score complete samples with both models."""
    samples = FleetTables(spark, base_dir).health_samples
    result = health.train_health_model(samples)
    path = f"{new_run_dir(spark, 'bundle')}/bundle"
    result.bundle.save(path)
    restored = health.HealthBundle.load(spark.newSession(), path)
    if restored.features != FEATURES or restored.target != TARGET or restored.metrics != result.bundle.metrics:
        raise AssertionError("restored bundle differs from the saved one")
    rows = samples.where(health.complete(samples))
    before = result.bundle.predict(rows, "prediction_before")
    both = restored.predict(before, "prediction_after")
    return both.select("id", "prediction_before", "prediction_after")


def ingest_and_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest accepted uploads, then score every newly stored reading."""
    t = FleetTables(spark, base_dir)
    bundle = saved_bundle(spark, base_dir)
    run_dir = new_run_dir(spark, "ingest-score")
    run = ingest(spark, t.telemetry_requests, t.users, t.vehicles, run_dir, f"{run_dir}/telemetry")
    stored = spark.read.parquet(run.accepted)
    scored = bundle.predict(stored.select("request_id", "position", "id", "vehicle_id", "recorded_at",
                                          *[F.col(c).cast("double").alias(c) for c in READINGS]))
    path = write_table(scored.select("request_id", "position", "id", "vehicle_id", "recorded_at",
                                     "predicted_health"), f"{run_dir}/predictions")
    return spark.read.parquet(path).select("request_id", "position", "vehicle_id", "recorded_at",
                                           "predicted_health")


def health_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles' newest predicted health against their readings before, to flag fast-degrading packs."""
    t = FleetTables(spark, base_dir)
    return health.health_drift(t.telemetry, t.users, t.vehicles, saved_bundle(spark, base_dir))


def battery_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast each vehicle's pack ages, and the years until it falls to 80 percent."""
    t = FleetTables(spark, base_dir)
    return health.battery_forecast(t.telemetry, t.users, t.vehicles, saved_bundle(spark, base_dir))

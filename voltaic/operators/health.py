"""Battery-health regression with MLlib: features, split, scaling, forest, metrics.

The model predicts ``battery_health`` from the seven readings. Training keeps
only complete rows, splits them 75/25 with an exact, seeded rule, fits
``VectorAssembler -> StandardScaler -> RandomForestRegressor`` on the training
side and scores the held-out side. The fitted pipeline and its metadata
(feature names, target, metrics) form a *bundle* saved side by side.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import newest_first
from voltaic.operators.history import counted_once
from voltaic.operators.reads import reachable_vehicles
from voltaic.schemas import FEATURES, TARGET

SEED = 42
TEST_FRACTION = 0.25
NUM_TREES = 200
MAX_DEPTH = 8
# Statistics budget per training pass: more tree nodes are grown per pass over
# the data (fewer passes), while each task's histogram buffer stays bounded.
FOREST_MEMORY_MB = 512
# Hash buckets for the exact split: per-bucket counts are at most this many rows,
# so they are few enough for one task at any input size.
SPLIT_BUCKET_BITS = 16
# Training rows, about, that decide which rows are trained on together, and the depth of the tree that does.
LAYOUT_ROWS = 20_000
LAYOUT_DEPTH = 6


def select_features(readings: DataFrame) -> DataFrame:
    """The model's seven features, as doubles in their fixed order, keyed by id."""
    return readings.select("id", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def feature_record(values: Column, names=FEATURES) -> list[Column]:
    """Pick features by name from a map column (extra keys ignored, missing -> null)."""
    return [F.try_element_at(values, F.lit(n)).cast("double").alias(n) for n in names]


def complete(df: DataFrame, columns=(*FEATURES, TARGET)) -> Column:
    """True where none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_train_test(samples: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Exact seeded split of the complete rows: ceil(n * fraction) test rows, the rest train.

    Each row gets a 64-bit hash of its values, the seed and its occurrence number
    among exact copies, so membership depends on neither partitioning nor input
    order. The test rows are those with the lowest hashes. Per-bucket counts on
    the hash's top bits tell in which bucket they end, and only the rows of this
    bucket are ranked, to find the last of them.
    """
    cols = [c for c in samples.columns]
    rows = samples.where(complete(samples))
    copies = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    exploded = copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__occ"))
    hashed = exploded.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("__occ")))
    hashed = hashed.withColumn("__bucket", F.shiftright("__h", 64 - SPLIT_BUCKET_BITS))
    counts = hashed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    everything = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", "__n", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
                            F.ceil(F.sum("__n").over(everything) * F.lit(test_fraction)).alias("__n_test"))
    ending = offsets.select("__bucket", "__n", (F.col("__n_test") - F.col("__before")).alias("__place")).where(
        F.col("__place").between(1, F.col("__n"))).drop("__n")
    row = F.struct("__h", "__occ", *cols)
    within = Window.partitionBy("__bucket").orderBy("__h", "__occ", *cols)
    last = (hashed.join(F.broadcast(ending), "__bucket").withColumn("__rank", F.row_number().over(within))
            .where(F.col("__rank") == F.col("__place")).select(row.alias("__last")))
    return hashed.join(F.broadcast(last), F.lit(True), "left").select(
        *cols, F.when(row <= F.col("__last"), "test").otherwise("train").alias("split"), "__h", "__occ")


def standardize_features(split: DataFrame) -> DataFrame:
    """(x - mean) / population deviation per feature, fitted on 'train' rows only.

    A zero deviation is replaced by 1, so a feature constant on the training
    rows becomes 0 there. The statistics are one row, joined by broadcast.
    """
    stats = split.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"__mean_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"__sd_{c}") for c in FEATURES])
    joined = split.crossJoin(F.broadcast(stats))
    scaled = []
    for c in FEATURES:
        sd = F.when(F.col(f"__sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"__sd_{c}"))
        scaled.append(((F.col(c) - F.col(f"__mean_{c}")) / sd).alias(c))
    return joined.select("id", "split", *scaled)


def regression_metrics(pairs: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """n, mean absolute error and R² over (label, prediction) pairs, in one aggregate.

    Constant labels give R² 1 for an exact fit and 0 otherwise; fewer than two
    pairs give a null R², and no pairs a null MAE too.
    """
    y, p = F.col(label), F.col(prediction)
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"),
                    F.sum((y - p) * (y - p)).alias("__ss_res"), F.var_pop(y).alias("__var"))
    ss_tot = F.col("__var") * F.col("n")
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(ss_tot == 0, F.when(F.col("__ss_res") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("__ss_res") / ss_tot))
    return agg.select(F.col("n").cast("bigint"), "mae", r2.alias("r2"))


@dataclass
class HealthBundle:
    """A fitted pipeline with the feature names, target and metrics it was saved with."""

    model: PipelineModel
    features: tuple[str, ...] = FEATURES
    target: str = TARGET
    metrics: dict = field(default_factory=dict)
    info: dict = field(default_factory=dict)

    def save(self, path: str) -> None:
        """Write the model and a one-line metadata record side by side."""
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/model")
        meta = json.dumps({"features": list(self.features), "target": self.target,
                           "metrics": self.metrics, "info": self.info})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HealthBundle":
        """Restore a bundle; missing feature names default to the standard seven,
        missing metrics to none."""
        model = PipelineModel.load(f"{path}/model")
        line = spark.read.text(f"{path}/metadata").first()
        meta = json.loads(line[0]) if line is not None else {}
        return cls(model, tuple(meta.get("features") or FEATURES), meta.get("target") or TARGET,
                   dict(meta.get("metrics") or {}), dict(meta.get("info") or {}))

    def predict(self, df: DataFrame, output: str = "predicted_health") -> DataFrame:
        """Append one unclipped prediction per row; rows with a null feature get null."""
        features = list(self.features)
        ok = complete(df, features)
        scored = self.model.transform(df.withColumn("__complete", ok))
        return scored.withColumn(output, F.when(F.col("__complete"), F.col("__prediction"))).drop(
            "__complete", "__prediction", "__features", "__scaled")


def health_pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED) -> Pipeline:
    """Assemble the seven features, standardize them, fit a random forest on the target."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="__features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="__features", outputCol="__scaled", withMean=True, withStd=True)
    forest = RandomForestRegressor(featuresCol="__scaled", labelCol=TARGET, predictionCol="__prediction",
                                   numTrees=num_trees, maxDepth=max_depth, seed=seed,
                                   featureSubsetStrategy="all", maxMemoryInMB=FOREST_MEMORY_MB,
                                   cacheNodeIds=True, checkpointInterval=10)
    return Pipeline(stages=[assembler, scaler, forest])


@dataclass
class TrainResult:
    bundle: HealthBundle
    n_rows: int
    n_dropped: int
    n_train: int
    n_test: int


def training_partitions(n_rows: int) -> int:
    """Partitions to train on: one per 10,000 rows up to 12, more only where each would exceed 300,000 rows.

    In every pass each partition sends its own histograms of all growing tree nodes through the shuffle,
    up to 200 MB whatever its number of rows.
    """
    return max(1, min(math.ceil(n_rows / 10_000), 12), math.ceil(n_rows / 300_000))


def canonical_order(df: DataFrame, n_rows: int) -> DataFrame:
    """Fix the partitioning and row order of training data by the rows' values.

    Forest bagging draws per partition in row order, so a fixed layout makes
    retraining on the same rows give the same model.

    Rows that the forest's trees will split alike share a partition. A node of these trees then has its
    rows in one or two partitions, and its histograms from all others are zeros, which compress to
    almost nothing. What is alike is told by the leaves of a single tree, fitted to some of the rows.
    """
    parts, order = training_partitions(n_rows), ["__h", "__occ"]
    by_hash = df.repartition(parts, *order).sortWithinPartitions(*order)
    if parts == 1:
        return by_hash
    some = df.where(F.pmod("__h", F.lit(n_rows)) < LAYOUT_ROWS).repartition(1).sortWithinPartitions(*order).persist()
    if some.isEmpty():
        return by_hash
    guide = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="__features"),
        DecisionTreeRegressor(featuresCol="__features", labelCol=TARGET, predictionCol="__prediction", leafCol="__leaf",
                              maxDepth=LAYOUT_DEPTH, seed=SEED)]).fit(some)
    # Neighbouring leaves have neighbouring numbers. The fraction lets a large leaf be cut too.
    place = F.col("__leaf") + F.pmod(F.xxhash64(*order), F.lit(1 << 20)) / F.lit(1 << 20)
    cuts = guide.transform(some).agg(F.percentile(place, [i / parts for i in range(1, parts)])).first()[0]
    some.unpersist()
    bounds = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="__place", outputCol="__part")
    placed = bounds.transform(guide.transform(df).withColumn("__place", place))
    return placed.repartitionById(parts, F.col("__part").cast("int")).select(*df.columns).sortWithinPartitions(*order)


def fit_bundle(train: DataFrame, test: DataFrame, n_train: int, num_trees: int = NUM_TREES,
               max_depth: int = MAX_DEPTH, seed: int = SEED) -> HealthBundle:
    """Fit on ``train``, measure on ``test``; both are rows of ``split_train_test``."""
    rows = canonical_order(train, n_train).select(*FEATURES, TARGET).persist()  # read several times
    model = health_pipeline(num_trees, max_depth, seed).fit(rows)
    rows.unpersist()
    m = regression_metrics(model.transform(test), TARGET, "__prediction").first()
    info = {"seed": seed, "test_fraction": TEST_FRACTION, "num_trees": num_trees, "max_depth": max_depth, "n_train": n_train}
    return HealthBundle(model, FEATURES, TARGET, {"mae": m["mae"], "r2": m["r2"], "n_test": m["n"]}, info)


def train_health_model(samples: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                       seed: int = SEED) -> TrainResult:
    """Split, fit on the training side, score the test side, and build the bundle.

    The split is computed once and kept (memory, spilling to disk) for both sides.
    """
    n_rows = samples.count()
    split = split_train_test(samples, seed).persist()
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    bundle = fit_bundle(split.where("split = 'train'"), split.where("split = 'test'"), n_train, num_trees, max_depth, seed)
    split.unpersist()
    return TrainResult(bundle, n_rows, n_rows - n_train - n_test, n_train, n_test)


def evaluate_bundle(bundle: HealthBundle, samples: DataFrame) -> DataFrame:
    """Score the held-out rows of the split the bundle was trained with."""
    seed = int(bundle.info.get("seed", SEED))
    test = split_train_test(samples, seed).where(F.col("split") == "test")
    scored = bundle.predict(test, "prediction")
    return regression_metrics(scored, bundle.target, "prediction").select(
        F.col("n").alias("n_test"), "mae", "r2")


def health_drift(telemetry: DataFrame, users: DataFrame, vehicles: DataFrame, bundle: HealthBundle, previous: int = 50) -> DataFrame:
    """Each reachable vehicle's newest predicted health against the mean over its ``previous`` readings before.

    The newest readings are chosen first, within each task and then per vehicle, and only they are scored.
    Exact copies take one place together.
    """
    place = F.dense_rank().over(Window.partitionBy("vehicle_id", "user_id").orderBy(*newest_first()))
    owned = reachable_vehicles(users, vehicles).select(F.col("id").alias("vehicle_id"), "user_id")
    newest = (telemetry.withColumn("place", place).where(F.col("place") <= previous + 1)
              .join(owned, ["vehicle_id", "user_id"], "left_semi").dropDuplicates(["vehicle_id", "user_id", "id"]))
    scored = bundle.predict(newest.select("user_id", "vehicle_id", "id", "recorded_at", "place",
                                          *[F.col(c).cast("double").alias(c) for c in FEATURES]))
    first, earlier = F.col("place") == 1, F.when(F.col("place") > 1, F.col("predicted_health"))
    found = scored.groupBy("user_id", "vehicle_id").agg(
        *[F.max(F.when(first, F.col(name))).alias(alias) for name, alias in
          (("id", "reading_id"), ("recorded_at", "recorded_at"), ("predicted_health", "predicted_health"))],
        F.count_if(~first).cast("int").alias("previous_readings"), F.avg(earlier).alias("previous_health"))
    return found.withColumn("drift", F.col("predicted_health") - F.col("previous_health"))


SECONDS_PER_YEAR = 365.25 * 86400
WORN_OUT = 80.0  # percent of health at which a pack is due for replacement


def battery_forecast(telemetry: DataFrame, users: DataFrame, vehicles: DataFrame, bundle: HealthBundle, least_days: int = 30) -> DataFrame:
    """Fit a line through each reachable vehicle's predicted health over time and extend it to ``WORN_OUT``.

    The line comes from five sums per vehicle, so readings are combined within each task before the
    shuffle, and only the sums are joined with the reachable vehicles. Times count from the table's
    first reading, which keeps the sums exact enough.
    """
    owned = reachable_vehicles(users, vehicles).select(F.col("id").alias("vehicle_id"), "user_id")
    rows = telemetry.select("id", "user_id", "vehicle_id", "recorded_at", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    scored = bundle.predict(counted_once(rows))
    span = telemetry.agg(F.min("recorded_at").alias("__start"))
    years = (F.unix_micros("recorded_at") - F.unix_micros("__start")) / F.lit(1e6 * SECONDS_PER_YEAR)
    w, t, h = F.col("weight"), F.col("__t"), F.col("predicted_health") - WORN_OUT
    sums = (scored.crossJoin(F.broadcast(span)).withColumn("__t", years).groupBy("user_id", "vehicle_id").agg(
        F.sum(w).alias("readings"), F.min("recorded_at").alias("first_at"), F.max("recorded_at").alias("last_at"), F.max(t).alias("__last"),
        (F.sum(w * t) / F.sum(w)).alias("__mean_t"), (F.sum(w * h) / F.sum(w)).alias("__mean_h"),
        (F.sum(w * t * h) / F.sum(w)).alias("__th"), (F.sum(w * t * t) / F.sum(w)).alias("__tt"))
        .join(owned, ["vehicle_id", "user_id"], "left_semi"))
    long_enough = F.unix_micros("last_at") - F.unix_micros("first_at") >= F.lit(least_days * 86_400_000_000)
    slope = (F.col("__th") - F.col("__mean_t") * F.col("__mean_h")) / (F.col("__tt") - F.col("__mean_t") * F.col("__mean_t"))
    lined = sums.withColumn("change_per_year", F.when(long_enough, slope)).withColumn(
        "__above", F.col("__mean_h") + F.col("change_per_year") * (F.col("__last") - F.col("__mean_t")))
    left = F.when(F.col("__above") <= 0, F.lit(0.0)).when(F.col("change_per_year") < 0, -F.col("__above") / F.col("change_per_year"))
    return lined.select("user_id", "vehicle_id", "readings", "first_at", "last_at", (F.col("__above") + WORN_OUT).alias("health_now"),
                        "change_per_year", left.alias("years_left"))

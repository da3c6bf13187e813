"""Route labels: an MLlib classifier from journey end points to named routes.

Training rows are stored journeys with a route label (not null, empty or ``unknown``) and all four
start/end coordinates. Each is multiplied into jittered copies, split 70/30, and a multinomial
logistic regression is tuned by 4-fold cross-validation on weighted F1. Journeys are labelled
with the predicted route when the model is at least 90 percent sure, else ``unknown``.

Labels are compared exactly, so direction, case and trailing spaces make different classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.tuning import Regressions

COORDINATES = [
    "start_location_latitude",
    "start_location_longitude",
    "end_location_latitude",
    "end_location_longitude",
]
UNKNOWN = "unknown"
COPIES = 200
JITTER_DEGREES = 0.001
TRAIN_SHARE = 0.7
CONFIDENCE = 0.90
FOLDS = 4
ROWS_PER_FIT_PARTITION = 500_000
# Tuning grid in the order settings are tried; on equal scores the earlier setting wins, so the
# weakest regularisation (the most confident model) comes first.
REG_PARAMS = [0.001, 0.01, 0.1]
MAX_ITERS = [30, 20, 10]


def training_rows(journeys: DataFrame) -> DataFrame:
    """Journeys usable for training: a real route label and all four coordinates present."""
    has_label = F.col("label").isNotNull() & ~F.col("label").isin("", UNKNOWN)
    located = F.lit(True)
    for c in COORDINATES:
        located = located & F.col(c).isNotNull()
    return journeys.where(has_label & located)


def uniform(seed: int, salt: str, *parts: Column | str) -> Column:
    """A reproducible uniform number in [0, 1) from a hash of the seed, a salt and the parts."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *cols), F.lit(1 << 53))
    return bits.cast("double") / F.lit(float(1 << 53))


def _row_key(df: DataFrame) -> Column:
    """A hash of a training row's values, computed once per row before it is multiplied."""
    return F.xxhash64("id", "device_id", "label", *COORDINATES)


def augment_routes(
    training: DataFrame, copies: int = COPIES, jitter: float = JITTER_DEGREES, seed: int = 42,
    partitions: int | None = None, keep: Sequence[str] = (),
) -> DataFrame:
    """Replace each training row by ``copies`` copies whose coordinates move by up to ``jitter``.

    Each coordinate of each copy moves independently by a uniform amount in [-jitter, jitter],
    drawn from a hash of the row, the copy number and the coordinate, so the same seed always gives
    the same rows whatever the partitioning. The original row is not kept.

    A row stored several times is augmented as often, each time with its own draws.

    The (small) training rows are spread over ``partitions`` (default: the cluster's parallelism)
    by their hash before they are multiplied, so the copies are made, and later fitted, in
    parallel without shuffling the multiplied rows. Columns named in ``keep`` stay with the copies.
    """
    spark = training.sparkSession
    partitions = partitions or spark.sparkContext.defaultParallelism
    row = ["id", "device_id", "label", *COORDINATES, *keep]
    counted = training.groupBy(*row).agg(F.count(F.lit(1)).alias("_times"))
    each = counted.select(*row, F.explode(F.sequence(F.lit(1).cast("long"), "_times")).alias("_time"))
    keyed = each.select(*row, F.xxhash64(_row_key(each), "_time").alias("_key"))
    keyed = keyed.repartition(partitions, "_key")
    copied = keyed.select(
        *row, "_key",
        F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"),
    )
    moved = [
        (F.col(c) + (uniform(seed, c, "_key", "copy") * 2 - 1) * F.lit(jitter)).alias(c)
        for c in COORDINATES
    ]
    return copied.select("id", "device_id", F.col("copy").cast("int").alias("copy"), *moved,
                         "label", *keep, "_key")


def split_sides(augmented: DataFrame, train_share: float = TRAIN_SHARE, seed: int = 42) -> DataFrame:
    """Add ``split``: 'train' with probability ``train_share``, else 'test', reproducibly per row."""
    key = F.col("_key") if "_key" in augmented.columns else _row_key(augmented)
    draw = uniform(seed, "split", key, "copy")
    return augmented.withColumn(
        "split", F.when(draw < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def route_features(training: DataFrame) -> DataFrame:
    """Each training journey's feature vector [start lat, start lng, end lat, end lng] as an array."""
    missing = F.raise_error(F.lit("a training journey lacks a coordinate")).cast("double")
    return training.select("id", "label", F.array(*[F.coalesce(c, missing) for c in COORDINATES]).alias("features"))


def _label_indexer() -> StringIndexer:
    return StringIndexer(inputCol="label", outputCol="label_ind", handleInvalid="keep", stringOrderType="frequencyDesc")


def _regressions(indexer: StringIndexerModel, rows: DataFrame, folds: int) -> Regressions:
    """Rows (label, coordinates, fold) ready for fitting; one more class stands for labels never seen."""
    return Regressions(indexer.transform(rows), "label_ind", COORDINATES, "fold", len(indexer.labels) + 1, folds)


def _route_model(indexer: StringIndexerModel, regressions: Regressions, weights: np.ndarray) -> PipelineModel:
    assembler = VectorAssembler(inputCols=COORDINATES, outputCol="features", handleInvalid="error")
    return PipelineModel(stages=[indexer, assembler, regressions.model(weights)])


def fit_partitions(training: DataFrame, copies: int = COPIES) -> int:
    """How many partitions the copies of these rows need: few for a small table, and none of them large."""
    rows = training.count() * copies
    spread = min(training.sparkSession.sparkContext.defaultParallelism, -(-rows // (ROWS_PER_FIT_PARTITION // 5)))
    return max(1, spread, -(-rows // ROWS_PER_FIT_PARTITION))


@dataclass
class TrainedRoutes:
    """A tuned route model and its cross-validation scores, one per grid setting, in grid order."""

    model: PipelineModel
    settings: list[tuple[float, int]]
    mean_f1: list[float]
    chosen: int


def train_route_model(train_side: DataFrame, folds: int = FOLDS, seed: int = 42,
                      label_rows: DataFrame | None = None) -> TrainedRoutes:
    """Tune the classifier by ``folds``-fold cross-validation on weighted F1 and refit the best.

    The nine settings are fitted together on the whole side and without each fold (see :mod:`tuning`), so that
    tuning reads the rows about as often as one fit does. The result is one pipeline model: label indexer, feature assembler and the chosen regression. No training rows
    is an error rather than an empty model.

    Classes are numbered by how often their label occurs in ``label_rows``: give the rows before
    augmentation, so that the numbers don't depend on the split (default: the training side).
    """
    if train_side.limit(1).count() == 0:
        raise ValueError("no training rows: no stored journey has a route label and coordinates")
    settings = [(reg, iters) for reg in REG_PARAMS for iters in MAX_ITERS]
    # folds follow from the rows themselves, so that scores don't depend on how they are spread
    fold = F.pmod(F.xxhash64("label", *COORDINATES, F.lit(seed)), F.lit(folds)).cast("int")
    indexer = _label_indexer().fit(train_side if label_rows is None else label_rows)
    regressions = _regressions(indexer, train_side.select("label", *COORDINATES, fold.alias("fold")), folds)
    try:
        scores, weights = zip(*regressions.cross_validated_f1(REG_PARAMS, MAX_ITERS))
        best = max(range(len(scores)), key=lambda i: (scores[i], -i))
        model = _route_model(indexer, regressions, weights[best])
    finally:
        regressions.close()
    return TrainedRoutes(model=model, settings=settings, mean_f1=list(scores), chosen=best)


def route_labels(model: PipelineModel) -> list[str]:
    """The class names of a route model, by class index (most frequent first)."""
    return list(model.stages[0].labels)


def predict_routes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (route name, or ``unknown`` for the unseen-label class) and
    ``top_probability`` to rows with four non-null coordinates. A map-side transform: the model
    travels with the tasks and nothing is shuffled."""
    labels = route_labels(model)
    had_label = "label" in rows.columns
    scoring = rows.withColumnRenamed("label", "_label_in") if had_label else rows
    scored = model.transform(scoring.withColumn("label", F.lit("")))
    names = F.array(*[F.lit(name) for name in labels])
    index = F.col("prediction").cast("int")
    predicted = F.when(index < len(labels), F.element_at(names, index + 1)).otherwise(F.lit(UNKNOWN))
    out = scored.withColumns(
        {"predicted": predicted, "top_probability": F.array_max(vector_to_array("probability"))}
    ).drop("label", "label_ind", "features", "rawPrediction", "probability", "prediction")
    return out.withColumnRenamed("_label_in", "label") if had_label else out


def label_journeys(model: PipelineModel, journeys: DataFrame, confidence: float = CONFIDENCE,
                   only_unlabelled: bool = False) -> DataFrame:
    """Give journeys the predicted route when the model is at least ``confidence`` sure.

    Otherwise, and for journeys with a null or non-finite coordinate, the label is ``unknown``. With
    ``only_unlabelled`` only rows whose label is null or empty change. Rows keep their order of
    columns; nothing is shuffled.
    """
    own = F.struct(*COORDINATES)
    filled = journeys.withColumn("_own", own).withColumns(
        {c: F.when(F.abs(c) < float("inf"), F.col(c)).otherwise(0.0) for c in COORDINATES}
    )
    complete = F.lit(True)
    for c in COORDINATES:
        complete = complete & F.coalesce(F.abs(f"_own.{c}") < float("inf"), F.lit(False))
    confident = (F.col("top_probability") >= confidence) & (F.col("predicted") != F.lit(UNKNOWN))
    label = F.when(complete & confident, F.col("predicted")).otherwise(F.lit(UNKNOWN))
    if only_unlabelled:
        label = F.when(F.col("label").isNull() | (F.col("label") == ""), label).otherwise(F.col("label"))
    restored = {c: F.col(f"_own.{c}") for c in COORDINATES}
    return predict_routes(model, filled).withColumns({"label": label} | restored).select(*journeys.columns)


def validate_routes(training: DataFrame, reg_param: float, max_iter: int, parts: int = 4, seed: int = 42) -> DataFrame:
    """Per route: how many of its journeys a model labels right that has never seen them or a copy of them.

    The training rows are dealt to ``parts`` by a hash of everything but the id, so that stored repeats stay
    together. Each part is labelled by a model with the given settings, trained on jittered copies of the
    other parts. ``correct``, ``unknown`` and ``wrong`` add up to ``journeys``. Rows with a NaN coordinate are
    left out; a part that leaves no other rows to learn from is unknown. No training rows is an error.
    """
    real = F.lit(True)
    for c in COORDINATES:
        real = real & ~F.isnan(c)
    content = [c for c in training.columns if c != "id"]
    part = F.pmod(F.xxhash64(*content, F.lit(seed)), F.lit(parts)).cast("int")
    rows = training.where(real).select("id", "device_id", "label", *COORDINATES, F.col("label").alias("route"), part.alias("part"))
    used = sorted(r["part"] for r in rows.select("part").distinct().collect())
    if not used:
        raise ValueError("no training rows: no stored journey has a route label and coordinates")
    if len(used) == 1:
        labelled = [rows.select("route", F.lit(UNKNOWN).alias("label"))]
    else:
        indexer = _label_indexer().fit(rows)
        copied = augment_routes(rows, seed=seed, partitions=fit_partitions(rows), keep=["part"])
        regressions = _regressions(indexer, copied.select("label", *COORDINATES, F.col("part").alias("fold")), parts)
        try:
            weights = regressions.fit([(reg_param, p) for p in used], [max_iter])[:, 0]
            models = [_route_model(indexer, regressions, w) for w in weights]
        finally:
            regressions.close()
        labelled = [
            label_journeys(model, rows.where(F.col("part") == p)).select("route", "label") for p, model in zip(used, models)
        ]
    given = reduce(DataFrame.union, labelled)
    right, unsure = F.col("label") == F.col("route"), F.col("label") == UNKNOWN
    return given.groupBy("route").agg(
        F.count("*").alias("journeys"), F.count_if(right).alias("correct"), F.count_if(unsure).alias("unknown"),
        F.count_if(~right & ~unsure).alias("wrong"),
    ).withColumnRenamed("route", "label")


def evaluate(model: PipelineModel, test_side: DataFrame) -> dict[str, float]:
    """Weighted F1, weighted precision, weighted recall and accuracy on held-out rows."""
    scored = model.transform(test_side).groupBy("label_ind", "prediction").agg(F.count("*").cast("double").alias("rows"))
    scored = scored.persist()
    try:
        out = {}
        for key, metric in [("f1", "f1"), ("weighted_precision", "weightedPrecision"),
                            ("weighted_recall", "weightedRecall"), ("accuracy", "accuracy")]:
            out[key] = float(MulticlassClassificationEvaluator(
                labelCol="label_ind", predictionCol="prediction", weightCol="rows", metricName=metric).evaluate(scored))
        return out
    finally:
        scored.unpersist()


def route_coordinate_stats(training: DataFrame) -> DataFrame:
    """Per route: training rows and mean, max, min and sample standard deviation of each coordinate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in COORDINATES:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.max(c).alias(f"{c}_max"), F.min(c).alias(f"{c}_min"),
                 F.stddev_samp(c).alias(f"{c}_stddev")]
    return training.groupBy("label").agg(*aggs)


def route_counts(labelled: DataFrame) -> DataFrame:
    """Per vehicle and label: journeys and total distance."""
    return labelled.groupBy("device_id", "label").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("distance").cast("long").alias("distance_m")
    )

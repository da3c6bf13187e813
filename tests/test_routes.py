"""Route classifier: augmentation laws, label indexing, split, training choice and labelling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import routes as R

# Invented places: home, office, depot and port.
PLACES = {"home": (48.20, 16.37), "office": (48.30, 16.10), "depot": (47.95, 16.40), "port": (48.22, 16.62)}
ROUTES = [("home", "office"), ("office", "home"), ("home", "depot"), ("depot", "home"),
          ("home", "port"), ("port", "home")]

JOURNEY_DDL = (
    "id STRING, device_id BIGINT, start_location_latitude DOUBLE, start_location_longitude DOUBLE, "
    "end_location_latitude DOUBLE, end_location_longitude DOUBLE, distance BIGINT, label STRING"
)


def _route_rows():
    rows = []
    for i, (a, b) in enumerate(ROUTES):
        (la, ga), (lb, gb) = PLACES[a], PLACES[b]
        rows.append((f"r{i}", 7000 + i, la, ga, lb, gb, 1000, f"{a} -> {b}"))
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    training = spark.createDataFrame(_route_rows(), JOURNEY_DDL)
    sides = R.split_sides(R.augment_routes(training))
    return R.train_route_model(sides.where(F.col("split") == "train"))


def test_augmentation_laws(spark):
    training = spark.createDataFrame(_route_rows(), JOURNEY_DDL)
    augmented = R.augment_routes(training)
    assert augmented.count() == 200 * len(ROUTES)
    joined = augmented.join(training.select("id", *[F.col(c).alias(f"o_{c}") for c in R.COORDINATES]), "id")
    worst = joined.select(
        F.greatest(*[F.abs(F.col(c) - F.col(f"o_{c}")) for c in R.COORDINATES]).alias("d")
    ).agg(F.max("d")).first()[0]
    assert worst <= 0.001
    spread = augmented.groupBy("id").agg(*[F.stddev_samp(c).alias(c) for c in R.COORDINATES])
    for row in spread.collect():
        assert all(0 < row[c] < 0.001 for c in R.COORDINATES)
    again = R.augment_routes(training)
    assert augmented.exceptAll(again).count() == 0


def test_split_is_reproducible_and_near_seventy_thirty(spark):
    training = spark.createDataFrame(_route_rows() * 3, JOURNEY_DDL)
    sides = R.split_sides(R.augment_routes(training))
    share = sides.where(F.col("split") == "test").count() / sides.count()
    assert abs(share - 0.3) < 0.02
    assert sides.exceptAll(R.split_sides(R.augment_routes(training))).count() == 0


def test_training_picks_confident_setting_and_labels_known_routes(spark, trained):
    assert trained.settings[0] == (0.001, 30)
    assert trained.mean_f1[trained.chosen] == max(trained.mean_f1)
    journeys = spark.createDataFrame(
        [(f"j{i}", 1, la, ga, lb, gb, 10, "") for i, (la, ga, lb, gb) in
         enumerate([(*PLACES[a], *PLACES[b]) for a, b in ROUTES])]
        + [("odd", 1, 48.20, 16.37, 48.2001, 16.3701, 10, ""),
           ("gap", 1, None, 16.37, 48.30, 16.10, 10, "")],
        JOURNEY_DDL,
    )
    labelled = {r.id: r.label for r in R.label_journeys(trained.model, journeys).collect()}
    for i, (a, b) in enumerate(ROUTES):
        assert labelled[f"j{i}"] == f"{a} -> {b}"
    assert labelled["gap"] == "unknown"
    assert labelled["odd"] in {"unknown"} | {f"{a} -> {b}" for a, b in ROUTES}


def test_no_journeys_give_no_rows(spark, trained):
    empty = spark.createDataFrame([], JOURNEY_DDL)
    assert R.label_journeys(trained.model, empty).count() == 0


def test_no_training_rows_is_an_error(spark):
    empty = spark.createDataFrame([], JOURNEY_DDL)
    with pytest.raises(ValueError, match="no training rows"):
        R.train_route_model(empty)


def test_relabel_changes_only_unlabelled_rows(spark, trained):
    journeys = spark.createDataFrame(
        [("a", 1, *PLACES["home"], *PLACES["office"], 5, None),
         ("b", 1, *PLACES["home"], *PLACES["office"], 5, "kept as is"),
         ("c", 1, None, None, None, None, 5, "")],
        JOURNEY_DDL,
    )
    out = {r.id: r.label for r in R.label_journeys(trained.model, journeys, only_unlabelled=True).collect()}
    assert out == {"a": "home -> office", "b": "kept as is", "c": "unknown"}


def test_repeated_rows_draw_their_own_copies(spark):
    # Made-up journeys: one stored three times, one once.
    one, other = ("a", 1, "home", 41.0, 2.0, 41.5, 2.5), ("b", 1, "work", 42.0, 2.0, 42.5, 2.5)
    names = ["id", "device_id", "label", *R.COORDINATES]
    rows = R.split_sides(R.augment_routes(spark.createDataFrame([one, one, other, one], names), copies=50))
    assert {r.id: r["count"] for r in rows.groupBy("id").count().collect()} == {"a": 150, "b": 50}
    assert rows.select("id", *R.COORDINATES).distinct().count() == 200
    sides = rows.where("id = 'a'").groupBy("copy").agg(F.count_distinct("split").alias("n")).where("n = 2")
    assert sides.count() > 0


def test_classes_are_numbered_by_the_rows_given(spark):
    # Made-up training side in which the rarer label comes out ahead.
    names = ["label", *R.COORDINATES]
    side = spark.createDataFrame([("b", 1.0, 1.0, 1.0, i / 9) for i in range(9)] + [("a", 5.0, 5.0, 5.0, i / 9) for i in range(8)], names)
    stored = spark.createDataFrame([("a",), ("a",), ("b",)], ["label"])
    assert R.route_labels(R.train_route_model(side, folds=2, label_rows=stored).model) == ["a", "b"]

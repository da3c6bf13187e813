"""Shared fixtures: one local Spark session and helpers to build telemetry frames."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetpulse.schemas import FRAME_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetpulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(tables_root) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="fleetpulse-run-")


BASE_EPOCH = 1_772_409_600  # 2026-03-02T00:00:00Z


def iso(seconds: float) -> str:
    """ISO-8601 UTC text for ``BASE_EPOCH + seconds`` (whole seconds or milliseconds)."""
    import datetime as dt

    moment = dt.datetime.fromtimestamp(BASE_EPOCH + seconds, tz=dt.timezone.utc)
    if float(seconds).is_integer():
        return moment.strftime("%Y-%m-%dT%H:%M:%SZ")
    return moment.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def frame(
    frame_id,
    device,
    seconds,
    ignition=True,
    lat=48.2,
    lng=16.37,
    located=True,
    address="Invented Street 1",
    odometer=None,
    fuel_used=None,
    fuel_level=None,
    throttle=None,
    server_seconds=None,
    time_text=None,
):
    """A telemetry frame as a nested row of the declared schema (invented values)."""
    can = None
    if odometer is not None or fuel_used is not None or fuel_level is not None or throttle is not None:
        can = {
            "vehicle": {
                "mileage": {"distance": odometer},
                "pedals": {"throttle": {"level": throttle}},
            },
            "fuel": {"consumed": {"volume": fuel_used}, "level": fuel_level},
        }
    received = iso(server_seconds if server_seconds is not None else seconds + 1.5)
    return {
        "id": frame_id,
        "version": "1",
        "timestamp": time_text if time_text is not None else iso(seconds),
        "server": {"timestamp": received},
        "attributes": {"tenantId": "t-1", "deviceId": None if device is None else str(device)},
        "gnss": {
            "type": "Gps",
            "coordinate": {"lat": lat, "lng": lng} if located else None,
            "address": address,
        },
        "ignition": {"status": ignition},
        "can": can,
    }


def frames_df(spark, rows):
    return spark.createDataFrame(rows, FRAME_SCHEMA)

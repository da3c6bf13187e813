"""Schemas of the telemetry frame and of the stored tables.

A telemetry frame is the nested JSON object a tracker sends. The declared schema is applied on read,
so undeclared fields are dropped and every field may be null. ``device.battery.voltage`` is a
double because trackers send decimals there.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields.items()])


def _status() -> T.StructType:
    return _struct(status=T.BooleanType())


# The declared telemetry frame.
FRAME_SCHEMA: T.StructType = _struct(
    id=T.LongType(),
    version=T.StringType(),
    timestamp=T.StringType(),
    server=_struct(timestamp=T.StringType()),
    attributes=_struct(
        tenantId=T.StringType(),
        deviceId=T.StringType(),
        manufacturer=T.StringType(),
        model=T.StringType(),
        identifier=T.StringType(),
    ),
    device=_struct(
        battery=_struct(voltage=T.DoubleType(), level=T.LongType()),
        mileage=_struct(distance=T.LongType()),
    ),
    can=_struct(
        vehicle=_struct(
            mileage=_struct(distance=T.LongType()),
            pedals=_struct(throttle=_struct(level=T.IntegerType())),
            cruise=_status(),
            handBrake=_status(),
            doors=_struct(indicator=_status()),
            lights=_struct(hazard=_status(), fog=_status()),
            seatBelts=_struct(indicator=_status()),
            beams=_struct(high=_status()),
            lock=_struct(central=_status()),
            gear=_struct(reverse=_status()),
            airConditioning=_status(),
        ),
        engine=_struct(time=_struct(duration=T.LongType())),
        battery=_struct(charging=_status()),
        fuel=_struct(consumed=_struct(volume=T.LongType()), level=T.IntegerType()),
    ),
    gnss=_struct(
        type=T.StringType(),
        coordinate=_struct(lat=T.DoubleType(), lng=T.DoubleType()),
        altitude=T.DoubleType(),
        speed=T.IntegerType(),
        course=T.IntegerType(),
        address=T.StringType(),
        satellites=T.IntegerType(),
    ),
    ignition=_status(),
)

# The declared frame with the speed limit of the road, which some trackers add.
FRAME_WITH_LIMIT: T.StructType = T.StructType(
    [
        T.StructField(f.name, T.StructType([*f.dataType.fields, T.StructField("speedLimit", T.DoubleType())]))
        if f.name == "gnss"
        else f
        for f in FRAME_SCHEMA.fields
    ]
)

JOURNEY_DDL = (
    "id STRING, device_id BIGINT, start_timestamp TIMESTAMP, start_location_address STRING, "
    "start_location_latitude DOUBLE, start_location_longitude DOUBLE, end_timestamp TIMESTAMP, "
    "end_location_address STRING, end_location_latitude DOUBLE, end_location_longitude DOUBLE, "
    "distance BIGINT, consumption BIGINT, label STRING"
)

ALERT_DDL = (
    "id STRING, device_id BIGINT, created TIMESTAMP, type_id BIGINT, location_address STRING, "
    "location_latitude DOUBLE, location_longitude DOUBLE, value STRING"
)

STORED_ALERT_DDL = (
    "id STRING, device_id BIGINT, created TIMESTAMP, type_id BIGINT, location_address STRING, "
    "location_latitude DECIMAL(11,7), location_longitude DECIMAL(11,7), value STRING"
)

STORED_FRAME_DDL = (
    "id BIGINT, device_id BIGINT, created TIMESTAMP, received TIMESTAMP, "
    "location_created TIMESTAMP, location_address STRING, location_latitude DECIMAL(11,7), "
    "location_longitude DECIMAL(11,7), location_altitude DOUBLE, location_speed FLOAT, "
    "location_valid BOOLEAN, location_course FLOAT, ignition BOOLEAN"
)


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a flat DDL string (no nested types), in order."""
    names = []
    depth = 0
    start = 0
    for pos, char in enumerate(ddl + ","):
        if char in "(<":
            depth += 1
        elif char in ")>":
            depth -= 1
        elif char == "," and depth == 0:
            names.append(ddl[start:pos].split()[0])
            start = pos + 1
    return names


JOURNEY_COLUMNS = ddl_columns(JOURNEY_DDL)
ALERT_COLUMNS = ddl_columns(ALERT_DDL)
STORED_FRAME_COLUMNS = ddl_columns(STORED_FRAME_DDL)

# NOT NULL columns of the stored tables, in the order they are checked.
JOURNEY_REQUIRED = [
    "id",
    "device_id",
    "start_timestamp",
    "start_location_address",
    "start_location_latitude",
    "start_location_longitude",
]
STORED_FRAME_REQUIRED = ["id", "device_id", "created", "received"]

# Alert kinds stored in ``type_id``.
THROTTLE_TYPE = 1
FUEL_TYPE = 2

# Display value of every fuel alert; the measured drop is not part of it.
FUEL_ALERT_VALUE = "5% in less or 5 minutes"

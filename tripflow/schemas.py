"""Declared schemas of the trip data model.

Schemas are written as DDL-like text ("name type, ...") so they read like the
table definitions they stand for, and are turned into ``StructType`` on demand.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
    "decimal(38,9)": T.DecimalType(38, 9),
    "array<float>": T.ArrayType(T.FloatType()),
}


def struct(ddl: str) -> T.StructType:
    """Turn ``"a bigint, b string"`` into a nullable ``StructType``."""
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, type_name = part.strip().split(None, 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


# The canonical (wide) trip: one row per trip record, any service.
CANONICAL_TRIP_DDL = (
    "vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, rate_code_id bigint, "
    "store_and_fwd_flag string, pu_location_id bigint, do_location_id bigint, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, "
    "taxi_type string, extracted_at timestamp_ntz"
)
CANONICAL_TRIP = struct(CANONICAL_TRIP_DDL)

# Staged wide trips add the payment name after the payment code.
STAGED_TRIP = T.StructType(
    CANONICAL_TRIP.fields[:10]
    + [T.StructField("payment_type_name", T.StringType(), True)]
    + CANONICAL_TRIP.fields[10:]
)

# The narrow trip layout used by the light-weight pipeline.
NARROW_TRIP = struct(
    "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, payment_type_id bigint, "
    "extracted_at timestamp_ntz"
)

# Yellow monthly file layout: 18 columns in file order.
YELLOW_FILE = struct(
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)

# The yellow layout as warehouse tables over CSV files declare it: ids are text, and amounts are exact.
YELLOW_IDS = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
YELLOW_TEXT_IDS = T.StructType([T.StructField(f.name, T.StringType() if f.name in YELLOW_IDS else f.dataType)
                                for f in YELLOW_FILE.fields])
YELLOW_EXACT = T.StructType([T.StructField(f.name, T.DecimalType(38, 9) if f.dataType == T.DoubleType() else f.dataType)
                             for f in YELLOW_TEXT_IDS.fields])

# Green monthly file layout: 20 columns in file order.
GREEN_FILE = struct(
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type double, "
    "trip_type double, congestion_surcharge double"
)

# Loaded trip tables of the hashed monthly load: id, file name, then the trip.
HASHED_TRIP = struct(
    "unique_row_id string, filename string, vendor_id bigint, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
    "rate_code_id bigint, store_and_fwd_flag string, pu_location_id bigint, "
    "do_location_id bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

# Day-partitioned loaded trips: binary id, exact decimal money.
PARTITIONED_TRIP = struct(
    "unique_row_id binary, filename string, pickup_date date, vendor_id bigint, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count bigint, "
    "trip_distance decimal(38,9), rate_code_id bigint, store_and_fwd_flag string, "
    "pu_location_id bigint, do_location_id bigint, payment_type bigint, "
    "fare_amount decimal(38,9), extra decimal(38,9), mta_tax decimal(38,9), "
    "tip_amount decimal(38,9), tolls_amount decimal(38,9), "
    "improvement_surcharge decimal(38,9), total_amount decimal(38,9), "
    "congestion_surcharge decimal(38,9)"
)

# Staged for-hire trips.
STAGED_FHV = struct(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, pickup_location_id bigint, dropoff_location_id bigint, "
    "sr_flag bigint, affiliated_base_number string, source_file string"
)

PAYMENT_LOOKUP = struct("payment_type_id bigint, payment_type_name string")

ZONES = struct("LocationID bigint, Borough string, Zone string, service_zone string")

DAILY_FARE_REPORT = struct(
    "trip_date date, taxi_type string, payment_type string, trip_count bigint, "
    "total_fare double, avg_fare double"
)

CHECK_REPORT = struct(
    "table_name string, column_name string, check_name string, failures bigint, passed boolean"
)

# Column descriptions kept with the table definitions.
CANONICAL_TRIP_COMMENTS = {
    "vendor_id": "1 or 2, rarely 6; missing in a few records",
    "pickup_datetime": "Start of the trip; has no time zone",
    "dropoff_datetime": "End of the trip; before the pickup in a few faulty records",
    "passenger_count": "0 to 6",
    "trip_distance": "Miles; zero or over a hundred in some records",
    "rate_code_id": "1 to 6, or 99",
    "store_and_fwd_flag": "Y or N",
    "pu_location_id": "Zone of the pickup, see taxi_zones",
    "do_location_id": "Zone of the dropoff, see taxi_zones",
    "payment_type": "Code of the payment, see payment_types; 0 where details are missing",
    "fare_amount": "Dollars; negative for refunds",
    "total_amount": "Dollars, with all extras; negative for refunds",
    "taxi_type": "yellow or green",
    "extracted_at": "When the monthly file was fetched",
}

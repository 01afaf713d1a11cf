"""Record layout of the vehicle emission data and the fixed vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten model features, in model order: five measurements, then the fuel
# one-hot flags for D, E, N, X, Z.
NUMERIC_FEATURES = [
    "Engine_Size",
    "Cylinders",
    "Fuel_Consumption_City",
    "Fuel_Consumption_Hwy",
    "Fuel_Consumption_Comb",
]
FUEL_LETTERS = ["D", "E", "N", "X", "Z"]
FLAG_FEATURES = [f"Fuel_Type_{letter}" for letter in FUEL_LETTERS]
FEATURES = NUMERIC_FEATURES + FLAG_FEATURES
LABEL = "CO2_Emissions"

# The eleven fields of one vehicle record, in record order (the label sits
# between the measurements and the flags).
RECORD_FIELDS = NUMERIC_FEATURES + [LABEL] + FLAG_FEATURES

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType(), True) for name in NUMERIC_FEATURES + [LABEL]]
    + [T.StructField(name, T.BooleanType(), True) for name in FLAG_FEATURES]
)
MESSAGE_SCHEMA = T.ArrayType(RECORD_SCHEMA, containsNull=True)

VEHICLE_TABLE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True), T.StructField("model_key", T.StringType(), True)]
    + list(RECORD_SCHEMA.fields)
)

BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("engine_size", T.DoubleType(), True),
        T.StructField("cylinders", T.IntegerType(), True),
        T.StructField("fuel_city", T.DoubleType(), True),
        T.StructField("fuel_hwy", T.DoubleType(), True),
        T.StructField("fuel_comb", T.DoubleType(), True),
        T.StructField("fuel_type", T.StringType(), True),
        T.StructField("pinned_seq", T.LongType(), True),
    ]
)

MODEL_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("batch", T.LongType(), True),
        T.StructField("feature_names", T.ArrayType(T.StringType()), True),
        T.StructField("weights", T.ArrayType(T.DoubleType()), True),
        T.StructField("intercept", T.DoubleType(), True),
        T.StructField("t", T.LongType(), True),
        T.StructField("eta0", T.DoubleType(), True),
        T.StructField("power_t", T.DoubleType(), True),
        T.StructField("alpha", T.DoubleType(), True),
        T.StructField("means", T.ArrayType(T.DoubleType()), True),
        T.StructField("scales", T.ArrayType(T.DoubleType()), True),
        T.StructField("n", T.LongType(), True),
        T.StructField("n_excluded", T.LongType(), True),
        T.StructField("rmse_before", T.DoubleType(), True),
        T.StructField("rmse", T.DoubleType(), True),
        T.StructField("committed", T.BooleanType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

# Learning settings of the online regressor: initial rate, inverse-scaling
# power and L2 penalty.
DEFAULT_ETA0 = 0.01
DEFAULT_POWER_T = 0.25
DEFAULT_ALPHA = 1e-4

# Rows per message when the source table is packed for the broker.
MESSAGE_SIZE = 200

# Defaults of the prediction form for unset inputs.
REQUEST_DEFAULTS = {
    "engine_size": 1.5,
    "cylinders": 4,
    "fuel_city": 8.0,
    "fuel_hwy": 6.0,
    "fuel_comb": 7.0,
    "fuel_type": "D",
}
REQUEST_INPUTS = ["engine_size", "cylinders", "fuel_city", "fuel_hwy", "fuel_comb", "fuel_type"]

# Broker coordinates used when packing messages, unless given.
DEFAULT_KEY = "latest_data"
DEFAULT_TOPIC = "streaming_data"
DEFAULT_PARTITION = 0

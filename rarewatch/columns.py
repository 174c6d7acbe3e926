"""Column names and schemas of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

V_COLUMNS = [f"V{i}" for i in range(1, 29)]
# Raw model inputs, in training order.
RAW_FEATURES = ["Time", *V_COLUMNS, "Amount"]
# Processed model inputs, in training order: the raw 30 plus time features.
PROCESSED_FEATURES = [*RAW_FEATURES, "Hour", "Day"]
# Columns standardised with train statistics.
SCALED_COLUMNS = ["Time", "Amount", "Hour", "Day"]
LABEL = "Class"
ROW_ID = "row_id"

RAW_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType(), False)]
    + [T.StructField(c, T.DoubleType(), True) for c in RAW_FEATURES]
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

SPLITS = ("train", "valid", "test")

"""Comma-separated telemetry and forecast files, and the raw-to-canonical mapping.

Telemetry exported by devices or simulators arrives as CSV with a header, in
the raw vocabulary (``vehicle_id, timestamp, plugged_in, soc_percent, ...``).
``read_telemetry_csv`` reads it with a declared schema (bound by header name,
not by position) and attaches an arrival sequence ``_seq`` that follows file
order, so keep-last and monotonicity checks have an order to rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugcast.functions.timestamps import parse_iso_timestamp
from plugcast.functions.values import nan_to_null, plug_state

# Raw telemetry names and their canonical names.
RAW_TO_CANONICAL = {
    "vehicle_id": "asset_id",
    "plugged_in": "is_plugged_in",
    "soc_percent": "soc",
    "interval_start_utc": "timestamp",
}

RAW_CSV_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("plugged_in", T.StringType()),
    T.StructField("soc_percent", T.DoubleType()),
    T.StructField("gap_flag", T.StringType()),
    T.StructField("soc_delta", T.DoubleType()),
])

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


#: File splits whose places in file order may be broadcast.
BROADCAST_SPLITS = 100_000

#: Text that would break a line, or be lost, and what stands for it in an exchange file.
#: The backslash comes first when writing and last when reading.
ESCAPES = {"\\": "\\-", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
NULL_TEXT = "\\N"
EXCHANGE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False, "timestampFormat": TIMESTAMP_FORMAT}


def _read_by_header(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read CSV with declared types, whatever the order of its columns.

    Spark binds a CSV schema by position, so the header is read first and the
    types are arranged in its order (files of one export share a header).
    """
    header = spark.read.options(**options).option("header", True).csv(path).columns
    types = {f.name: f for f in schema.fields}
    ordered = T.StructType([types.get(name, T.StructField(name, T.StringType())) for name in header])
    return (spark.read.options(**options).option("header", True).option("enforceSchema", False)
            .schema(ordered).csv(path))


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_exchange_csv(df: DataFrame, path: str) -> None:
    """Write flat rows as CSV with a header, overwriting, so that every value can be restored.

    In texts, a backslash code stands for line breaks, backslashes and null. Each
    row is therefore one line, and large files can be read in splits.
    """
    def coded(name: str):
        text = F.col(name)
        for plain, code in ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(code))
        return F.coalesce(text, F.lit(NULL_TEXT))

    (df.withColumns({name: coded(name) for name in _texts(df.schema)})
     .write.mode("overwrite").options(**EXCHANGE).csv(path))


def read_exchange_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_exchange_csv`, binding columns by header name."""
    def plain(name: str):
        # The CSV reader takes an empty text for null; a true null has its own code.
        text = F.coalesce(F.col(name), F.lit(""))
        restored = text
        for original, code in reversed(ESCAPES.items()):
            restored = F.replace(restored, F.lit(code), F.lit(original))
        return F.when(text != NULL_TEXT, restored)

    df = _read_by_header(spark, path, schema, **EXCHANGE)
    return df.withColumns({name: plain(name) for name in _texts(schema)}).select(*schema.names)


def read_telemetry_csv(spark: SparkSession, path: str,
                       schema: T.StructType = RAW_CSV_SCHEMA) -> DataFrame:
    """Read telemetry CSV with a header; add ``_seq`` in file order.

    Unknown header columns are read as text. ``_seq`` orders rows
    by file path, then by position within the file: the split's start offset
    and the row's place in its split (``monotonically_increasing_id`` only
    increases within a partition, so it is offset per split).
    """
    df = (_read_by_header(spark, path, schema)
          .withColumn("_file", F.col("_metadata.file_path"))
          .withColumn("_start", F.col("_metadata.file_block_start"))
          .withColumn("_row", F.monotonically_increasing_id()))
    # One row per file split (data size / block size of them): its rank in
    # file order and its first row id. No window ever runs over the rows themselves.
    splits = (df.groupBy("_file", "_start").agg(F.min("_row").alias("_first"))
              .withColumn("_split", F.row_number().over(Window.orderBy("_file", "_start"))
                          .cast("long")))
    few = splits.limit(BROADCAST_SPLITS + 1).count() <= BROADCAST_SPLITS
    return (df.join(F.broadcast(splits) if few else splits, on=["_file", "_start"])
            .withColumn("_seq", F.col("_split") * F.lit(1 << 33) + F.col("_row") - F.col("_first"))
            .drop("_file", "_start", "_row", "_split", "_first"))


def standardize_columns(df: DataFrame, mapping: dict[str, str] = RAW_TO_CANONICAL) -> DataFrame:
    """Rename raw columns to canonical names; names not present are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_columns(df: DataFrame) -> DataFrame:
    """Canonical types: UTC instant, plug state 0/1, SOC double with NaN as null."""
    cols = {}
    if "timestamp" in df.columns and dict(df.dtypes)["timestamp"] == "string":
        cols["timestamp"] = parse_iso_timestamp(F.col("timestamp"))
    if "is_plugged_in" in df.columns:
        cols["is_plugged_in"] = plug_state(F.col("is_plugged_in"))
    if "soc" in df.columns:
        cols["soc"] = nan_to_null(F.col("soc").cast("double"))
    return df.withColumns(cols) if cols else df


def canonical_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw telemetry CSV as canonical readings (asset_id, timestamp, plug, soc, _seq)."""
    df = cast_columns(standardize_columns(read_telemetry_csv(spark, path)))
    return df.select("asset_id", "timestamp", "is_plugged_in", "soc", "_seq")


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, overwriting; instants at microsecond precision in UTC."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by :func:`write_csv` with their declared schema."""
    return (spark.read.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
            .schema(schema).csv(path))


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row frame as a single JSON object file."""
    df.coalesce(1).write.mode("overwrite").json(path)

"""CSV exports and the JSON feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statlake.sources.metric_store import METRIC_SCHEMA, unless_missing


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export by column name, casting each column to ``schema``.

    Columns are matched by header name, not position. An unnamed leading column
    (an exported row index, read as ``_c0``) and other unknown columns are dropped.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    present = set(raw.columns)
    cols = [(F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return raw.select(*cols)


def csv_export(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with headed CSV, one folder per ``partition_by`` value. No index column."""
    writer = (df.write.mode("overwrite").option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def json_store_scan(spark: SparkSession, path: str,
                    schema: T.StructType = METRIC_SCHEMA) -> DataFrame:
    """Read the feature store: files of JSON objects or arrays, one a line, and of one array over many lines.

    The latter have a line that opens an array without closing it; there are few
    of them, and only their names reach the driver. A missing store is empty; a malformed record raises (FAILFAST) rather
    than being skipped, so a damaged store is never mistaken for a short one.
    """
    text = unless_missing(lambda: spark.read.text(path))
    if text is None:
        return spark.createDataFrame([], schema)
    text = text.select("value", F.col("_metadata.file_path").alias("file"))
    opens, closes = F.trim("value").startswith("["), F.trim("value").endswith("]")
    indented = [r.file for r in text.where(opens & ~closes).select("file").distinct().collect()]
    array = F.when(opens, F.col("value")).otherwise(F.concat(F.lit("["), "value", F.lit("]")))
    lines = text.where((F.trim("value") != "") & ~F.col("file").isin(indented)).select(
        F.inline(F.from_json(array, T.ArrayType(schema), {"mode": "FAILFAST"})))
    if not indented:
        return lines
    return lines.unionByName(spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", True).json(indented))


def json_store_append(spark: SparkSession, rows: DataFrame, path: str,
                      schema: T.StructType = METRIC_SCHEMA) -> None:
    """Append flat observation rows as JSON Lines, after checking the store reads cleanly.

    The existing store is read in full first, every column converted; if it is
    malformed the read raises and nothing is written.
    """
    json_store_scan(spark, path, schema).agg(*[F.count(f.name) for f in schema.fields]).collect()
    (rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
     .write.mode("append").option("dateFormat", "yyyy-MM-dd").json(path))

"""Loading raw exports into the raw layer.

Each manifest entry names a raw table and the file of its export. Exports
are read with their declared schema (so a mistyped file fails instead of
being coerced) and written unchanged as a replacing table. Parquet and CSV
exports are both supported; CSV is read the way spreadsheet-style exports
need (header, quoted newlines, doubled quotes), which makes a CSV file
unsplittable, so that option is set per file only.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind.plans.layers import write_table
from tradewind.sources.schemas import RAW_TABLE_DDL, raw_schema

REPORT_SCHEMA = "table_name string, status string, row_count bigint, column_count bigint"

# Fields of a CSV export that stand for a missing value.
CSV_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _is_missing_path(err: AnalysisException) -> bool:
    condition = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def read_export(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one export with the declared schema of ``name`` (or its own schema if undeclared)."""
    if path.endswith(".csv"):
        reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        if name in RAW_TABLE_DDL:
            # Without a schema every column is text under its header's name, wherever it stands.
            text = reader.csv(path)
            cleaned = [
                F.when(F.col(f.name).isin(*CSV_NULL_TOKENS), None).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
                for f in raw_schema(name).fields
            ]
            return text.select(*cleaned)
        return reader.csv(path)
    reader = spark.read.schema(raw_schema(name)) if name in RAW_TABLE_DDL else spark.read
    return reader.parquet(path)


def source_column_count(spark: SparkSession, path: str) -> int:
    """Columns of the export itself (Parquet footer or CSV header; no data scan)."""
    if path.endswith(".csv"):
        return len(spark.read.option("header", True).csv(path).columns)
    return len(spark.read.parquet(path).columns)


def raw_ingest(spark: SparkSession, manifest: Mapping[str, str], root: str) -> DataFrame:
    """Load every manifest entry into ``raw.<name>`` and report what happened.

    Absent files are reported as ``missing`` and leave any earlier table of
    that name untouched; loaded tables are replaced, never appended. Row
    counts are observed while writing, so no second pass reads the data.
    """
    rows = []
    for name, path in manifest.items():
        try:
            df = read_export(spark, name, path)
            columns = source_column_count(spark, path)
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            rows.append((name, "missing", None, None))
            continue
        seen = Observation(f"ingest_{name}")
        write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), "raw", name, root)
        rows.append((name, "loaded", int(seen.get["rows"]), columns))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def export_manifest(source_dir: str, names: list[str] | tuple[str, ...]) -> dict[str, str]:
    """Manifest of Parquet exports named ``<table>.parquet`` in one folder."""
    return {n: f"{source_dir.rstrip('/')}/{n}.parquet" for n in names}


COLUMN_REPORT_SCHEMA = (
    "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint, text_length bigint"
)


def load_report(spark: SparkSession, manifest: Mapping[str, str], root: str) -> DataFrame:
    """Load the exports of a manifest into the raw layer and profile every column that arrived.

    Absent exports are skipped and keep their earlier table. ``text_length`` adds up
    the characters of text columns and is NULL for others. Distinct values are
    counted after each column has been reduced to its values.
    """
    loaded = [r["table_name"] for r in raw_ingest(spark, manifest, root).collect() if r["status"] == "loaded"]
    parts = []
    for name in loaded:
        table = spark.table(f"raw.{name}")
        for field in table.schema.fields:
            value = F.col(f"`{field.name}`")
            length = F.length(value) * F.col("n") if field.dataType.simpleString() == "string" else F.lit(None)
            values = table.groupBy(value.alias(field.name)).agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                values.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                    F.count(value).alias("distinct_count"),
                    (F.coalesce(F.sum(length), F.lit(0)) if field.dataType.simpleString() == "string" else F.lit(None))
                    .cast("bigint")
                    .alias("text_length"),
                ).select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")
            )
    if not parts:
        return spark.createDataFrame([], COLUMN_REPORT_SCHEMA)
    return functools.reduce(DataFrame.unionByName, parts)

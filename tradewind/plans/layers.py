"""The raw, cleaned and analytics layers as catalog namespaces over shared storage.

Tables are Parquet folders below a warehouse root, registered as external
tables. Each load writes a new folder and then points the catalog entry at it, so
a load that fails leaves the earlier table as it was, and running queries finish on
the rows they started with. Folders of earlier loads stay until the storage's
own retention removes them. Reports are published as views in the analytics
layer over a snapshot of their rows taken at publish time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "cleaned", "analytics")


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def ensure_layers(spark: SparkSession, root: str) -> None:
    """Create the three namespaces if they do not exist yet."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}'")


def _quote(layer: str, name: str) -> str:
    return f"`{layer}`.`{name}`"


def _register_table(spark: SparkSession, layer: str, name: str, path: str) -> None:
    fq = _quote(layer, name)
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = spark.catalog.getTable(f"{layer}.{name}").tableType
        if kind == "VIEW":
            spark.sql(f"DROP VIEW {fq}")
        elif kind != "EXTERNAL":
            raise RuntimeError(f"{layer}.{name} exists as a {kind} table; refusing to replace it")
        elif spark.table(fq).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {fq} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{layer}.{name}")
            return
        else:
            # The entry keeps its columns when its location changes. Dropping it leaves the files.
            spark.sql(f"DROP TABLE {fq}")
    spark.sql(f"CREATE TABLE {fq} USING parquet LOCATION '{path}'")


def write_table(df: DataFrame, layer: str, name: str, root: str) -> str:
    """Replace ``layer.name`` with the rows of ``df``; returns the qualified name."""
    spark = df.sparkSession
    ensure_layers(spark, root)
    path = f"{layer_path(root, layer, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _register_table(spark, layer, name, path)
    return f"{layer}.{name}"


def publish_view(df: DataFrame, name: str, root: str, layer: str = "analytics", order: str | None = None) -> str:
    """Snapshot a report's rows and expose them as the view ``layer.name``.

    ``order`` is the report's sort order in SQL; files alone don't keep it.
    """
    spark = df.sparkSession
    ensure_layers(spark, root)
    path = f"{layer_path(root, layer, f'_snapshots/{name}')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    fq = _quote(layer, name)
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = spark.catalog.getTable(f"{layer}.{name}").tableType
        if kind == "EXTERNAL":
            spark.sql(f"DROP TABLE {fq}")
        elif kind != "VIEW":
            raise RuntimeError(f"{layer}.{name} exists as a {kind} table; refusing to replace it")
    sort = f" ORDER BY {order}" if order else ""
    spark.sql(f"CREATE OR REPLACE VIEW {fq} AS SELECT * FROM parquet.`{path}`{sort}")
    return f"{layer}.{name}"


def table_row_counts(spark: SparkSession, layer: str = "raw") -> DataFrame:
    """Rows of every table in a layer (views and temporary views excluded), by table name."""
    names = sorted(
        t.name for t in spark.catalog.listTables(layer) if not t.isTemporary and t.tableType != "VIEW"
    )
    frames = [spark.sql(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {_quote(layer, n)}") for n in names]
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("table_name")

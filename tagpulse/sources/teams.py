"""The teams table: created on first use, replaced whole on every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.schemas import TEAMS_SCHEMA


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, table: str, location: str, schema=TEAMS_SCHEMA,
                 fmt: str = "parquet") -> DataFrame:
    """Create the table if it is missing (a first run then reads no rows) and return it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING {fmt} LOCATION '{location}'")
    return spark.table(table)


def write_table(df: DataFrame, table: str) -> None:
    """Replace the table's contents with ``df`` (columns matched by position)."""
    df.write.mode("overwrite").insertInto(table, overwrite=True)
    df.sparkSession.catalog.refreshTable(table)


# The league's team file: no header; name, rank, division and ';'-separated synonyms
# (the last field may be quoted).
TEAM_FILE_SCHEMA = "team_name string, rank int, division string, synonyms string"


def read_team_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless team CSV with a fixed schema; an empty synonym field reads as ''."""
    raw = spark.read.schema(TEAM_FILE_SCHEMA).option("header", "false").option("quote", '"') \
        .option("mode", "FAILFAST").csv(path)
    return raw.withColumn("synonyms", F.coalesce(F.col("synonyms"), F.lit("")))

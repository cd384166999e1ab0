"""Exports for reporting tools: CSV data sets with a header, and the JSON snapshot.

CSV values are written exactly as stored: leading and trailing spaces are
kept (Spark's CSV writer trims them unless told not to) and NULL is an empty
field. Each export is a folder of part files of bounded length, written and read in
parallel: a file whose values hold line breaks can't be split on reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.functions.measures import BATCH, ORDER_LINE, measures_by

CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
ROWS_PER_FILE = 1_000_000
BREAKDOWNS = ["kpi_lines_by_plant", "kpi_batch_by_plant", "fact_sample", "dim_plant",
              "dim_product", "dim_business_unit", "dim_customer"]
SNAPSHOT = "measures_snapshot"


def export_path(export_dir: str, name: str) -> str:
    return f"{export_dir.rstrip('/')}/{name}"


def write_csv(df: DataFrame, export_dir: str, name: str) -> str:
    path = export_path(export_dir, name)
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def csv_row_count(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Data rows of a written CSV data set, headers excluded."""
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
          .csv(export_path(export_dir, name)))
    return df.agg(F.lit(name).alias("export_name"), F.count(F.lit(1)).alias("n_rows"))


def sample_lines(lines: DataFrame, n: int = 500) -> DataFrame:
    """The first n lines by order id: a repeatable sample (a top-k, no full sort)."""
    return lines.orderBy(F.asc("order_id")).limit(n)


def breakdowns(lines: DataFrame, batches: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "kpi_lines_by_plant": measures_by(lines, ORDER_LINE, ["plant_id"]),
        "kpi_batch_by_plant": measures_by(batches, BATCH, ["plant_id"]),
        "fact_sample": sample_lines(lines),
        **{n: dims[n] for n in ("dim_plant", "dim_product", "dim_business_unit", "dim_customer")},
    }


def write_breakdowns(gold: dict[str, DataFrame], export_dir: str) -> None:
    """Write the seven CSV exports from a gold layer's tables."""
    for name, df in breakdowns(gold["fact_order_line_gold"], gold["fact_batch_gold"], gold).items():
        write_csv(df, export_dir, name)


def breakdown_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [csv_row_count(spark, export_dir, n) for n in BREAKDOWNS])


def write_snapshot_json(snapshot: DataFrame, export_dir: str) -> str:
    path = export_path(export_dir, SNAPSHOT)
    snapshot.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_snapshot_json(spark: SparkSession, export_dir: str) -> DataFrame:
    """The snapshot read back with its declared schema (missing fields are NULL)."""
    return spark.read.schema(schemas.KPI_SNAPSHOT).json(export_path(export_dir, SNAPSHOT))

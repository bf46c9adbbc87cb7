"""Input tables of a load, one Parquet dataset each, found under a folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The inputs: deposit staging rows, loan CSV rows, raw workbook sheet rows, shipped transaction
# lines, the ETL audit log, the published bank enrichment dictionary and the lines staged from deposit workbooks.
INPUT_TABLES = ("deposit_rows", "loan_rows", "sheet_rows", "tx_lines", "audit_runs", "bank_lookup", "deposit_staged")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Parquet carries its schema, so scans prune columns and push filters.

    The setting ``spark.balanza.inputPartitions``, if given, deals every table to so many tasks after
    the scan. It helps where small files of one row group each meet many cores.
    """
    table = spark.read.parquet(table_path(folder, name))
    tasks = spark.conf.get("spark.balanza.inputPartitions", None)
    return table.repartition(int(tasks)) if tasks else table

"""The loan CSV: ``;``-separated UTF-8 with one header line, read and written with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAN_CSV_SCHEMA = (
    "fecha_corte date, entidad string, provincia string, canton string, segmento string, "
    "por_vencer decimal(20,2), no_devenga_intereses decimal(20,2), vencida decimal(20,2), "
    "total_saldo decimal(20,2), archivo_origen string"
)

# Whitespace is data (raw bank names carry leading and trailing blanks), so it is never trimmed.
_OPTIONS = {"sep": ";", "header": "true", "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
            "nullValue": "", "emptyValue": '""', "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Stands for a quoted empty field while reading; an unquoted one is null.
_EMPTY = "\ue000"


def write_loan_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV parts (dates ``yyyy-MM-dd``, amounts with a dot, empty field for null)."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_loan_csv(spark: SparkSession, path: str, schema: str = LOAN_CSV_SCHEMA) -> DataFrame:
    """Read loan CSV files with the explicit schema (no inference, so money stays decimal).

    Quoted fields may hold line breaks, so each file is read by one task; the writer makes many.
    """
    rows = (spark.read.schema(schema).options(**_OPTIONS).option("emptyValue", _EMPTY).option("multiLine", "true")
            .option("mode", "PERMISSIVE").csv(path))
    return rows.select(*(F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
                         for c, kind in rows.dtypes))

"""Writers for job outputs: Parquet tables, header-less CSV, and text lines.

All writers replace what is at the target path, so rerunning a job after a
failure leaves the same output and never appends duplicates. Writes are
distributed; only an explicitly requested single file funnels rows through one
task, after a distributed sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.session import ensure_checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table, optionally partitioned (whole-table overwrite by default)."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read back a Parquet table written by ``write_table``, with columns in ``schema`` order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


#: Text is written and read as it is: no trimming, quotes doubled, line breaks quoted,
#: an empty text quoted and a NULL left out. Only a line feed ends a row.
CSV_OPTIONS = {"header": "false", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escape": '"', "emptyValue": '""', "nullValue": ""}


def write_delimited(df: DataFrame, path: str, order_by: Sequence[str] = (),
                    single_file: bool = False) -> DataFrame:
    """Write comma-separated rows without a header and return exactly these rows.

    The rows are computed once, into a checkpoint, which feeds the files and the result.
    With ``order_by`` they are range-partitioned and sorted across tasks, so part files
    concatenate in order. For a ``single_file`` one task then only concatenates the sorted
    partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = (df.orderBy(*order_by) if order_by else df).checkpoint(eager=True)
    (rows.coalesce(1) if single_file else rows).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return rows


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header-less CSV written by ``write_delimited`` back with its types."""
    # Read as "", a quoted empty text could not be told from a NULL. No value can be this one.
    empty = f"empty-{uuid.uuid4()}"
    rows = spark.read.schema(schema).options(**CSV_OPTIONS | {"emptyValue": empty}).option("multiLine", "true").csv(path)
    return rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                         if f.dataType == StringType() else f.name for f in schema])


def write_lines(df: DataFrame, line: F.Column | str, path: str, compression: str = "none") -> None:
    """Write one text line per row (several, if ``line`` has line feeds)."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("overwrite").text(path, compression=compression)


def tuple_line(*cols: F.Column | str) -> F.Column:
    """Render a nested tuple text such as ``(a,b)`` or ``(a,(b,c))`` from columns.

    A ``tuple`` or ``list`` among ``cols`` is rendered as a nested tuple.
    """
    parts: list[F.Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        if isinstance(c, (tuple, list)):
            parts.append(tuple_line(*c))
        else:
            parts.append((F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.concat(F.lit("("), *parts, F.lit(")"))

"""The corpus table, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

import tessera
from tessera.session import output_path, work_dir
from tessera.sources.tables import read_table

_made: list[str] = []


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's process has it (on
    a cluster it is installed on the executors or shipped with the application)."""
    folder = os.path.dirname(os.path.dirname(os.path.abspath(tessera.__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, folder]))


def unused_name(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it (Spark ignores the case of names)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    find_package(spark)
    return read_table(spark, folder, "documents")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table of this run under the session's shared folder."""
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    _made.append(path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back: later steps start from the files
    and not from the work that made them, also after an executor is lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint, for small results that several steps read. Spark removes
    its files when nothing refers to them."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release(spark: SparkSession) -> None:
    """Remove the tables this process has staged so far. Results that were not written
    elsewhere by then can no longer be read."""
    jvm = spark.sparkContext._jvm
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

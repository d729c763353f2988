"""Readers of delimited text inputs: plain lines, positional typed rows, edge lists,
numeric vectors and stored labelled points.

Lines are read with ``spark.read.text`` (a file, folder or glob) and split by a
JVM regex, so parsing runs inside the scan's task with no Python per row.
Trailing separators are cut before splitting, so a trailing comma adds no empty
field and a line of separators only has no field at all. Two policies for a
malformed row exist: ``strict`` casts with ANSI semantics and fails the job on a
bad number or a short row; the lenient readers drop rows of the wrong arity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMA = ","
WHITESPACE = r"\s+"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per text line (``value``) of a file, folder or glob."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def split_fields(line: Column, sep: str = COMMA) -> Column:
    """Fields of a line: trailing separators cut first, then split on ``sep`` (a regex)."""
    trimmed = F.regexp_replace(line, f"({sep})+$", "")
    if sep == WHITESPACE:
        trimmed = F.regexp_replace(trimmed, r"^\s+", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, sep, -1))


def read_typed(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
               sep: str = COMMA, positions: Sequence[int] | None = None,
               date_format: str | None = None) -> DataFrame:
    """Positional fields cast to ``schema`` with ANSI casts: a missing field or a bad
    number fails the job. ``positions`` picks the 0-based field of each column."""
    pos = list(positions) if positions is not None else list(range(len(schema.fields)))
    f = split_fields(F.col("value"), sep)
    cols = []
    for field, p in zip(schema.fields, pos):
        raw = f[p]  # strict element access: a short row raises under ANSI mode
        if date_format and field.dataType.typeName() == "date":
            cols.append(F.to_date(raw, date_format).alias(field.name))
        else:
            cols.append(raw.cast(field.dataType).alias(field.name))
    return read_lines(spark, paths).select(*cols)


def read_by_arity(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
                  fields: int, sep: str = COMMA, at_least: bool = False,
                  positions: Sequence[int] | None = None) -> DataFrame:
    """Rows with exactly ``fields`` fields (or at least, with ``at_least``), others
    dropped; columns picked by position and cast leniently (NULL when unparsable)."""
    pos = list(positions) if positions is not None else list(range(len(schema.fields)))
    f = split_fields(F.col("value"), sep)
    n = F.size(F.col("f"))
    keep = n >= fields if at_least else n == fields
    return (read_lines(spark, paths).select(f.alias("f")).where(keep)
            .select(*[F.get(F.col("f"), p).try_cast(fd.dataType).alias(fd.name)
                      for fd, p in zip(schema.fields, pos)]))


def read_edges(spark: SparkSession, paths: str | Sequence[str], canonical: bool = False,
               skip_comments: bool = True) -> DataFrame:
    """Edges from the first two whitespace fields of each line (repeats kept).
    Blank and ``#`` lines are skipped; ``canonical`` puts the smaller id first."""
    lines = read_lines(spark, paths)
    if skip_comments:
        lines = lines.where(~F.trim(F.col("value")).startswith("#") & (F.trim(F.col("value")) != ""))
    f = split_fields(F.col("value"), WHITESPACE)
    edges = lines.select(f[0].cast("long").alias("src"), f[1].cast("long").alias("dst"))
    if canonical:
        edges = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return edges


def project_edges(lines: DataFrame, col: str = "value") -> DataFrame:
    """Second and third whitespace field of each line as an edge, also rendered ``src dst``."""
    f = split_fields(F.col(col), WHITESPACE)
    return lines.select(f[1].cast("long").alias("src"), f[2].cast("long").alias("dst")).select(
        "src", "dst", F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("line"))


def read_vectors(spark: SparkSession, paths: str | Sequence[str], sep: str = r" ",
                 key_cols: Sequence[str] = (), has_label: bool = False) -> DataFrame:
    """Numeric rows: optional leading text keys, an optional label, then the vector.

    Layouts: bare vector; label first; keys then label; keys without a label.
    """
    f = split_fields(F.col("value"), sep)
    k = len(key_cols)
    cols = [f[i].alias(name) for i, name in enumerate(key_cols)]
    start = k
    if has_label:
        cols.append(f[k].cast("double").alias("label"))
        start += 1
    cols.append(F.slice(f, start + 1, F.size(f) - start).cast("array<double>").alias("features"))
    return read_lines(spark, paths).select(*cols)


@dataclass(frozen=True)
class VectorLines:
    """A comma-separated text layout, one row per line: text keys, a label if there is one,
    and a vector of ``size`` numbers.

    Keys are percent-encoded, so they come back unchanged whatever they hold, and a line
    never breaks: files can be cut anywhere between lines. A NULL key is written ``\\N``.
    """

    size: int
    keys: tuple[str, ...] = ()
    has_label: bool = False

    def render(self, features: str = "features", label: str = "label") -> Column:
        """The line of a row; numbers come back bit for bit."""
        fields = [F.coalesce(F.url_encode(k), F.lit("\\N")) for k in self.keys]
        if self.has_label:
            fields.append(F.coalesce(F.col(label).cast("string"), F.lit("")))
        return F.concat_ws(",", *fields, F.array_join(F.col(features), ",", ""))

    def parse(self, lines: DataFrame, col: str = "value") -> DataFrame:
        """``lines`` with their keys, ``label``, ``features`` and ``reason``, which says why a
        line cannot be used and is NULL for a good one: it has another number of fields, or
        a label or value that is not a finite number. The other new columns of a bad line
        may be NULL."""
        start = len(self.keys) + self.has_label
        numbers = F.slice("_fields", start + 1 - self.has_label, self.size + self.has_label)
        finite = F.forall(numbers, lambda v: v.rlike(f"^{NUMBER}\\z") & (F.abs(v.try_cast("double")) < float("inf")))
        split = lines.withColumn("_fields", F.split(F.coalesce(col, F.lit("")), ",", -1))
        parsed = split.withColumn("reason", F.when(F.size("_fields") != start + self.size, "wrong number of fields")
                                  .when(~finite, "not a finite number"))
        for i, key in enumerate(self.keys):
            raw = F.get("_fields", F.lit(i))
            parsed = parsed.withColumn(key, F.when(raw != "\\N", F.try_url_decode(raw)))
        if self.has_label:
            parsed = parsed.withColumn("label", F.get("_fields", F.lit(start - 1)).try_cast("double"))
        vector = F.transform(F.slice("_fields", start + 1, self.size), lambda v: v.try_cast("double"))
        return parsed.withColumn("features", vector).drop("_fields")


NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
POINT_SCHEMA = "label DOUBLE, features ARRAY<DOUBLE>"


def parse_points(lines: DataFrame, col: str = "value") -> DataFrame:
    """``lines`` with ``label``, ``features`` and ``reason`` of the text form
    ``DataPoint(DenseVector(v1, v2, ...),y)``.

    Spaces, tabs and line ends around a line do not count. Each number has digits, and
    optionally a minus before them, a point with more digits, and an exponent; it must be
    finite as a double. ``reason`` says what is wrong with a line and is NULL for a valid one,
    the two other columns are NULL for an invalid one. A NULL line is an empty one.
    """
    text = F.coalesce(F.btrim(F.col(col), F.lit(" \t\r\n")), F.lit(""))
    # The vector ends at the first bracket, so no pattern runs over all of its values.
    shape = r"^DataPoint\(DenseVector\(([^()]*)\),([^()]*)\)\z"
    parts = lines.withColumns({"_line": text, "_values": F.split(F.regexp_extract(text, shape, 1), ", "),
                               "_label": F.regexp_extract(text, shape, 2)})
    number = f"^{NUMBER}\\z"
    parsed = parts.withColumns({
        "features": F.transform("_values", lambda v: F.when(v.rlike(number), v.try_cast("double"))),
        "label": F.when(F.col("_label").rlike(number), F.col("_label").try_cast("double"))})
    finite = F.forall("features", lambda v: F.abs(v) < float("inf")) & (F.abs("label") < float("inf"))
    reason = (F.when(F.col("_line") == "", "empty line")
              .when(~F.col("_line").rlike(shape), "not a point")
              .when(F.exists("features", lambda v: v.isNull()), "a value is not a number")
              .when(F.col("label").isNull(), "the label is not a number")
              .when(~finite, "a number is out of range"))
    return (parsed.withColumn("reason", reason)
            .withColumns({"features": F.when(F.col("reason").isNull(), F.col("features")),
                          "label": F.when(F.col("reason").isNull(), F.col("label"))})
            .drop("_line", "_values", "_label"))


def point_line(label: str = "label", features: str = "features") -> F.Column:
    """A point in the text form that ``parse_points`` reads; both numbers come back bit for bit."""
    values = F.array_join(F.transform(features, lambda v: v.cast("string")), ", ")
    return F.concat(F.lit("DataPoint(DenseVector("), values, F.lit("),"), F.col(label).cast("string"), F.lit(")"))


def read_points(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Stored labelled points as ``label DOUBLE, features ARRAY<DOUBLE>``: Parquet, or
    the text form of ``parse_points``, one point per line, without its invalid lines."""
    if fmt == "parquet":
        return spark.read.parquet(paths if isinstance(paths, str) else list(paths)).select(
            F.col("label").cast("double"), F.col("features").cast("array<double>"))
    return parse_points(read_lines(spark, paths)).where("reason is null").select("label", "features")

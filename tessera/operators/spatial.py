"""Overlap join of axis-parallel rectangles (closed intervals, touching counts).

Rectangles are cut into a uniform grid and equi-joined on (group, cell); a pair
is emitted only in the cell holding the lower-left corner of its intersection,
so it appears exactly once. Larger rectangles use a grid with larger cells, where
the smaller ones meet them. No pair is capped or dropped. Where only the number of
pairs counts, they are counted without being listed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX_COLS = ("xmin", "ymin", "xmax", "ymax")


def choose_cell_size(boxes: DataFrame, factor: float = 2.0) -> int:
    """A grid cell about ``factor`` times the median of the larger side of a box."""
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    med = boxes.agg(F.percentile_approx(side, 0.5).alias("m")).first()["m"]
    return max(1, int((med or 1) * factor))


def _overlaps(l: str, r: str) -> F.Column:
    return ((F.col(f"{l}.xmin") <= F.col(f"{r}.xmax")) & (F.col(f"{r}.xmin") <= F.col(f"{l}.xmax"))
            & (F.col(f"{l}.ymin") <= F.col(f"{r}.ymax")) & (F.col(f"{r}.ymin") <= F.col(f"{l}.ymax")))


GROWTH = 8


def overlap_pairs(boxes: DataFrame, by: str = "scene", key: str = "box_id", cell: int | None = None) -> DataFrame:
    """Every ordered pair ``(left_id, right_id)`` of rectangles of the same ``by`` group
    whose closed rectangles intersect, self-pairs and both orders included.

    Each rectangle has a level: cells grow by ``GROWTH`` from level to level, and it takes
    the first whose cells are at least as long as its longer side, so it touches four of
    them at most. It meets the rectangles of its own and of lower levels in these cells.
    """
    cell = cell or choose_cell_size(boxes)
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    level = F.greatest(F.lit(0), F.ceil(F.log(F.greatest(side, F.lit(1)) / cell) / F.log(F.lit(float(GROWTH))))).cast("int")
    b = boxes.select(by, key, *BOX_COLS).withColumn("level", level)
    levels = b.agg(F.max("level")).first()[0] or 0

    def gridded(levels_: F.Column) -> DataFrame:
        """One row per level in ``levels_`` and cell that the rectangle touches there."""
        size = F.pow(F.lit(float(GROWTH)), F.col("at")) * cell
        lines = [F.explode(F.sequence(F.floor(F.col(f"{c}min") / size), F.floor(F.col(f"{c}max") / size))) for c in "xy"]
        return (b.withColumn("at", F.explode(levels_)).withColumn("cx", lines[0]).withColumn("cy", lines[1])
                .withColumn("size", size))

    large, small = gridded(F.array("level")).alias("l"), gridded(F.sequence(F.col("level"), F.lit(levels))).alias("r")
    # A pair counts in the cell that holds the lower left corner of its intersection.
    px = F.greatest(F.col("l.xmin"), F.col("r.xmin"))
    py = F.greatest(F.col("l.ymin"), F.col("r.ymin"))
    pairs = (large.join(small, [F.col(f"l.{c}") == F.col(f"r.{c}") for c in (by, "at", "cx", "cy")])
             .where(_overlaps("l", "r") & (F.floor(px / F.col("l.size")) == F.col("l.cx")) & (F.floor(py / F.col("l.size")) == F.col("l.cy"))))
    one, two = F.struct(F.col(f"l.{key}").alias("a"), F.col(f"r.{key}").alias("b")), F.struct(F.col(f"r.{key}").alias("a"), F.col(f"l.{key}").alias("b"))
    # Within a level both orders come up by themselves.
    both = F.when(F.col("r.level") < F.col("l.level"), F.array(one, two)).otherwise(F.array(one))
    return (pairs.select(F.col(f"l.{by}").alias(by), F.explode(both).alias("p"))
            .select(by, F.col("p.a").alias("left_id"), F.col("p.b").alias("right_id")))


DIGIT_BITS = 4


def count_separated(boxes: DataFrame, by: str, dims: Sequence[tuple[Column, Column]], bits: int) -> DataFrame:
    """Per ``by`` group ``n``: the ordered pairs of rows (a, b) in which, for every
    ``(end, start)`` of ``dims``, ``end`` of a is below ``start`` of b.

    Both are whole numbers from 0 to below ``2 ** bits``. No pair is listed: two numbers
    differ first in one digit, below a common prefix. So every row is counted once for each
    digit (with two dimensions, each pair of digits), and rows with the same prefixes meet as
    a small table of counts by digit. A group of any size thus becomes many small ones.
    """
    levels, axes = -(-bits // DIGIT_BITS), range(len(dims))
    ends = F.struct(F.lit(1).alias("ends"), F.lit(0).alias("starts"), *[end.cast("long").alias(f"v{d}") for d, (end, _) in enumerate(dims)])
    starts = F.struct(F.lit(0).alias("ends"), F.lit(1).alias("starts"), *[start.cast("long").alias(f"v{d}") for d, (_, start) in enumerate(dims)])
    rows = boxes.select(by, F.inline(F.array(ends, starts)))
    for d in axes:
        rows = (rows.withColumn(f"level{d}", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
                .withColumn(f"v{d}", F.expr(f"shiftright(v{d}, {DIGIT_BITS} * level{d})")))
    at = [f"{c}{d}" for d in axes for c in ("level", "v")]
    cells = rows.groupBy(by, *at).agg(F.sum("ends").alias("ends"), F.sum("starts").alias("starts"))
    digits = [F.col(f"v{d}").bitwiseAND((1 << DIGIT_BITS) - 1).alias(f"digit{d}") for d in axes]
    prefixes = [F.shiftright(f"v{d}", DIGIT_BITS).alias(f"prefix{d}") for d in axes]
    # At most 2 ** DIGIT_BITS entries per dimension.
    tables = (cells.groupBy(by, *[f"level{d}" for d in axes], *prefixes)
              .agg(F.collect_list(F.when(F.col("ends") > 0, F.struct("ends", *digits))).alias("a"),
                   F.collect_list(F.when(F.col("starts") > 0, F.struct("starts", *digits))).alias("b")))
    below = " and ".join(f"x.digit{d} < y.digit{d}" for d in axes)
    n = F.expr(f"""aggregate(b, 0L, (total, y) -> total
        + y.starts * aggregate(a, 0L, (s, x) -> s + if({below}, x.ends, 0L)))""")
    return tables.where((F.size("a") > 0) & (F.size("b") > 0)).groupBy(by).agg(F.sum(n).alias("n"))


def mean_overlaps(boxes: DataFrame, by: str = "scene") -> DataFrame:
    """Per group: ordered overlapping pairs (as ``overlap_pairs`` lists them), rectangles, and
    pairs divided by rectangles rounded down.

    The pairs are counted, not listed, so the cost follows the rectangles. Corners are whole
    numbers. A rectangle with a missing corner, or one that ends before it starts, overlaps
    nothing and counts as a rectangle only.
    """
    valid = boxes.where("xmin <= xmax and ymin <= ymax").select(by, *BOX_COLS)
    low_x, low_y, high_x, high_y = valid.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    n = boxes.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    if low_x is None:
        return n.select(by, F.lit(0).cast("long").alias("pairs"), "n", F.lit(0).cast("long").alias("mean"))
    bits = max(1, int(high_x - low_x).bit_length(), int(high_y - low_y).bit_length())
    x = F.col("xmax").cast("long") - low_x, F.col("xmin").cast("long") - low_x
    up = F.col("ymax").cast("long") - low_y, F.col("ymin").cast("long") - low_y
    down = F.lit(high_y) - F.col("ymin").cast("long"), F.lit(high_y) - F.col("ymax").cast("long")
    # Apart are pairs that x or y separates; those that both do are counted twice. Each
    # separation has a mirror image with the pair in the other order.
    terms = [valid.groupBy(by).agg(F.expr("count(*) * count(*)").alias("n"))]
    for sign, dims in ((-2, [x]), (-2, [up]), (2, [x, up]), (2, [x, down])):
        terms.append(count_separated(valid, by, dims, bits).select(by, (F.col("n") * sign).alias("n")))
    pairs = reduce(DataFrame.unionAll, terms).groupBy(F.col(by).alias("_by")).agg(F.sum("n").alias("pairs"))
    return (n.join(pairs, F.col(by).eqNullSafe(F.col("_by")), "left")
            .select(by, F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "n")
            .withColumn("mean", F.expr("pairs div n")))

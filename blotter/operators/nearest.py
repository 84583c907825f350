"""Find the nearest points of a large set, however far away they are.

The points form a pyramid of grid cells, each level eight times finer than the
one above.  Every target starts in the single top cell and descends.  On each
level it keeps only the cells that can hold its nearest point: those whose
bounding box begins no farther away than the farthest corner of some other box.
Few cells remain per target on any level, whether its surroundings are empty
or crowded, so no target is paired with all points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.workspace import ensure_checkpoint_dir

#: Bits by which a level is finer than the one above it.
LEVEL_BITS = 3
#: Cells that a level may have at most to be copied to every task.
FEW_CELLS = 2 ** (6 * 2)


def _square(x: Column, y: Column) -> Column:
    return x * x + y * y


def _outside(value: Column, least: Column, most: Column) -> Column:
    """How far ``value`` lies outside the range; 0 inside."""
    return F.greatest(least - value, value - most, F.lit(0))


def _across(value: Column, least: Column, most: Column) -> Column:
    """Distance to the farther end of the range."""
    return F.greatest(F.abs(value - least), F.abs(most - value))


def nearest_points(targets: DataFrame, points: DataFrame) -> DataFrame:
    """All nearest ``points`` of every target: ``x``, ``y``, ``near_x``, ``near_y`` and ``square``, the squared distance.

    Both inputs have whole-number columns ``x`` and ``y``, not NULL and below
    2**30 in size.  Repeated rows count once.  Without points the result is empty.
    """
    ensure_checkpoint_dir(points.sparkSession)
    whole = [F.col(c).cast("long").alias(c) for c in ("x", "y")]
    points = points.select(*whole).distinct().checkpoint()
    targets = targets.select(*whole).distinct()
    low_x, low_y, high_x, high_y = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if low_x is None:
        none = F.lit(None).cast("long")
        return targets.limit(0).select("x", "y", none.alias("near_x"), none.alias("near_y"), none.alias("square"))
    levels = -(-max(high_x - low_x, high_y - low_y, 1).bit_length() // LEVEL_BITS)

    def cell(level: int) -> list[Column]:
        return [F.shiftright(F.col("x") - low_x, LEVEL_BITS * level), F.shiftright(F.col("y") - low_y, LEVEL_BITS * level)]

    found = targets.select("x", "y", F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    for level in range(levels - 1, -1, -1):
        column, row = cell(level)
        boxes = points.groupBy(column.alias("next_x"), row.alias("next_y")).agg(
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
        )
        boxes = boxes.withColumns({"cx": F.shiftright("next_x", LEVEL_BITS), "cy": F.shiftright("next_y", LEVEL_BITS)})
        if 4 ** (LEVEL_BITS * (levels - level)) <= FEW_CELLS:
            boxes = F.broadcast(boxes)
        x, y, x0, x1, y0, y1 = (F.col(c) for c in ("x", "y", "x0", "x1", "y0", "y1"))
        reached = found.join(boxes, ["cx", "cy"]).withColumns(
            {
                "square": _square(_outside(x, x0, x1), _outside(y, y0, y1)),
                "sure": F.min(_square(_across(x, x0, x1), _across(y, y0, y1))).over(Window.partitionBy("x", "y")),
            }
        )
        # On the last level a cell is one point, and both distances are its own.
        found = reached.where("square <= sure").select(
            "x", "y", F.col("next_x").alias("cx"), F.col("next_y").alias("cy"), "square"
        )
    return found.select("x", "y", (F.col("cx") + low_x).alias("near_x"), (F.col("cy") + low_y).alias("near_y"), "square")

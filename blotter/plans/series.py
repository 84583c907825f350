"""Incidents that belong together: crime series, and whether burglaries draw further ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import date_part, strict_date
from blotter.operators.dedupe import latest_versions
from blotter.operators.space_time import dense_series, near_pairs, square_distance
from blotter.plans import inputs
from blotter.plans.missing_areas import is_placed
from blotter.plans.quality import DEDUPE_INCIDENTS_SQL
from blotter.schema import HOTSPOT_TYPES
from blotter.workspace import ensure_checkpoint_dir

#: Upper ends of the distance bands, in coordinate units, and of the time bands, in days.
DISTANCE_BANDS, TIME_BANDS = (0, 500, 1000), (7, 14, 21, 28)


def placed_events(raw: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``ID``, ``x``, ``y`` and ``day`` (since 1970) of incidents whose latest version is of one of ``kinds``.

    Those without a real date or a place are left out.  Only incidents of which
    some version is of these kinds are brought down to one version.
    """
    wanted = F.col("Primary Type").isin(*kinds)
    latest = latest_versions(raw.join(raw.where(wanted).select("ID").distinct(), "ID", "left_semi").select(*raw.columns))
    x, y, day = F.col("X Coordinate"), F.col("Y Coordinate"), F.unix_date(strict_date(date_part("Date")))
    placed = latest.where(wanted & is_placed(x, y) & day.isNotNull())
    return placed.select("ID", x.cast("long").alias("x"), y.cast("long").alias("y"), day.cast("long").alias("day"))


def _placed_sql(kinds: tuple[str, ...]) -> str:
    return f"""
    SELECT "ID" AS id, CAST("X Coordinate" AS BIGINT) AS x, CAST("Y Coordinate" AS BIGINT) AS y,
           datediff('day', DATE '1970-01-01', CAST(try_strptime(string_split("Date", ' ')[1], '%m/%d/%Y') AS DATE)) AS day
    FROM ({DEDUPE_INCIDENTS_SQL})
    WHERE "Primary Type" IN ({", ".join(f"'{kind}'" for kind in kinds)})
      AND regexp_full_match(string_split("Date", ' ')[1], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      AND try_strptime(string_split("Date", ' ')[1], '%m/%d/%Y') IS NOT NULL
      AND NOT ("X Coordinate" = 0 AND "Y Coordinate" = 0) AND "X Coordinate" + "Y Coordinate" IS NOT NULL"""


CRIME_SERIES_SQL = f"""
WITH RECURSIVE events AS ({_placed_sql(HOTSPOT_TYPES)}
), near AS (
    SELECT a.id AS a, b.id AS b FROM events a JOIN events b
      ON abs(a.day - b.day) <= 14 AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
), core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 3
), reach AS (
    SELECT id, id AS other FROM core
    UNION
    SELECT r.id, n.b FROM reach r JOIN near n ON n.a = r.other WHERE n.b IN (SELECT id FROM core)
), series AS (SELECT id, min(other) AS series_id FROM reach GROUP BY id
)
SELECT id AS "ID", series_id, true AS is_core FROM series
UNION ALL
SELECT n.a, min(s.series_id), false FROM near n JOIN series s ON s.id = n.b WHERE n.a NOT IN (SELECT id FROM core) GROUP BY n.a
"""


def crime_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series of three or more kidnappings and robberies, linked within 1000 coordinate units and 14 days."""
    return dense_series(placed_events(inputs.raw(spark, folder), HOTSPOT_TYPES), 1000, 14, 3)


NEAR_REPEAT_PATTERN_SQL = f"""
WITH events AS ({_placed_sql(("BURGLARY",))}
), pairs AS (
    SELECT (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS square, abs(a.day - b.day) AS t
    FROM events a JOIN events b ON a.id < b.id
), banded AS (
    SELECT CASE WHEN square = 0 THEN 0 WHEN square <= 250000 THEN 500 WHEN square <= 1000000 THEN 1000 END AS d,
           CASE WHEN t <= 7 THEN 7 WHEN t <= 14 THEN 14 WHEN t <= 21 THEN 21 WHEN t <= 28 THEN 28 END AS t
    FROM pairs
), counted AS (
    SELECT max_distance, max_days, count(*) FILTER (d = max_distance AND t = max_days) AS pair_count,
           count(*) FILTER (d = max_distance) AS at_distance, count(*) FILTER (t = max_days) AS in_time
    FROM (SELECT unnest([0, 500, 1000]) AS max_distance), (SELECT unnest([7, 14, 21, 28]) AS max_days) LEFT JOIN banded ON true GROUP BY ALL
), expected AS (
    SELECT *, CAST(at_distance AS DOUBLE) * in_time / nullif((SELECT count(*) FROM pairs), 0) AS expected_count FROM counted
)
SELECT max_distance, max_days, pair_count, expected_count, pair_count / nullif(expected_count, 0) AS ratio FROM expected
"""


def _band(value: Column, ends: tuple[int, ...], names: tuple[int, ...]) -> Column:
    """The name of the first band that reaches up to ``value``."""
    return F.coalesce(*[F.when(value <= end, name) for end, name in zip(ends, names)])


def near_repeat_counts(events: DataFrame) -> DataFrame:
    """Pairs of ``events`` per distance and time band, next to the number that chance would give.

    Chance means that distance and time apart have nothing to do with each
    other.  Events at one place and day are counted, not paired, so the work
    grows with places and days in reach of each other, not with events.
    """
    ensure_checkpoint_dir(events.sparkSession)
    spots = events.groupBy("x", "y", "day").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    farthest, longest = DISTANCE_BANDS[-1], TIME_BANDS[-1]
    distance = _band(square_distance(), tuple(d * d for d in DISTANCE_BANDS), DISTANCE_BANDS).alias("max_distance")
    days = _band(F.abs(F.col("day") - F.col("near_day")), TIME_BANDS, TIME_BANDS).alias("max_days")

    def count_pairs(reach: dict[str, int], sides: dict[str, int], bands: list[Column], name: str) -> DataFrame:
        held = spots.groupBy(*reach).agg(F.sum("n").alias("n"))
        itself = F.lit(True)
        for c in reach:
            itself = itself & (F.col(c) == F.col(f"near_{c}"))
        # A pair with equal values in the first column is met from both sides, any other once.
        first = next(iter(reach))
        weight = F.when(F.col(first) == F.col(f"near_{first}"), 1).otherwise(2)
        twice = weight * F.col("n") * (F.col("near_n") - F.when(itself, 1).otherwise(0))
        banded = near_pairs(held, held, reach, sides, ahead=first).select(*bands, twice.alias("twice")).dropna()
        return banded.groupBy(*[c for c in banded.columns if c != "twice"]).agg(F.expr("sum(twice) div 2").alias(name))

    in_place, in_time = {"x": farthest, "y": farthest}, {"day": longest}
    # Few places have events within the same weeks, so long cells save copies; at any time many do, and short ones save pairs.
    long, short = {"x": 2 * farthest, "y": 2 * farthest}, {"x": farthest // 2}
    bands = events.sparkSession.range(1).select(F.explode(F.lit(list(DISTANCE_BANDS))).alias("max_distance"))
    bands = bands.select("max_distance", F.explode(F.lit(list(TIME_BANDS))).alias("max_days"))
    counted = (
        bands.join(count_pairs(in_time | in_place, long, [distance, days], "pair_count"), ["max_distance", "max_days"], "left")
        .join(count_pairs(in_place, short, [distance], "at_distance"), "max_distance", "left")
        .join(count_pairs(in_time, {}, [days], "in_time"), "max_days", "left")
        .fillna(0)
    )
    total = F.coalesce(spots.agg(F.sum("n").cast("double")).scalar(), F.lit(0.0))
    expected = F.try_divide(F.col("at_distance").cast("double") * F.col("in_time"), total * (total - 1) / 2)
    return counted.select("max_distance", "max_days", "pair_count", expected.alias("expected_count")).withColumn(
        "ratio", F.try_divide(F.col("pair_count").cast("double"), F.col("expected_count"))
    )


def near_repeat_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Whether burglaries draw further ones nearby: pairs by distance and days apart, against chance."""
    return near_repeat_counts(placed_events(inputs.raw(spark, folder), ("BURGLARY",)))

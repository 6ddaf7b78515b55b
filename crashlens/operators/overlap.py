"""Accidents that overlap in time, and accidents that followed another one close by.

``peak_open`` counts how many accidents of a city were open at once.  Starts and
ends are events of +1 and -1, summed per moment; the running sum is taken per
city and day, on top of what earlier days left open, so that a city with a large
share of all accidents is still spread over many tasks.

``secondary`` pairs each accident with earlier ones nearby.  The globe and time are
cut into cells several times as large as two partners can be apart.  Each accident
looks for partners in its own cell only; an earlier one is copied into the few other
cells that its followers may lie in.  So all partners of an accident meet in one
place, and they are counted there without moving any pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
NEARBY_KM = 3.218688
FOLLOW_SECONDS = 2 * 3600
# Side of a cell, in greatest distances of two partners, and its time span, in longest waits.
# Larger cells need fewer copies but compare more accidents.
CELL_SIDE = 4
CELL_SPAN = 2


def peak_open(accidents: DataFrame) -> DataFrame:
    """Per ``state, city``: ``n_open``, the most accidents open at once, and ``peak_start``, its first moment.

    An accident is open from its start up to, but not including, its end.
    Repeated rows count once; rows without a positive duration are left out.
    """
    place = ["state", "city"]
    rows = accidents.where("end_time > start_time").select("id", *place, "start_time", "end_time").distinct()
    ends = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))
    changes = (rows.select(*place, F.inline(ends)).groupBy(*place, "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    by_day = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy(*place, "day").agg(F.sum("change").alias("of_day"))
               .select(F.struct(*place, "day").alias("key"), F.coalesce(F.sum("of_day").over(by_day), F.lit(0)).alias("before")))
    within_day = Window.partitionBy(*place, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("in_day", F.sum("change").over(within_day))
    return (running.join(carried, F.struct(*place, "day").eqNullSafe(F.col("key")))
            .groupBy(*place, (F.col("before") + F.col("in_day")).alias("n_open")).agg(F.min("at").alias("first"))
            .groupBy(*place).agg(F.max("n_open").alias("n_open"), F.max_by("first", "n_open").alias("peak_start")))


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    def half_chord(a: str, b: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)

    chord = half_chord(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_chord(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cells_around(band: Column, side: float) -> Column:
    """Into how many cells a band of latitude is cut, each at least ``side`` (in radians) wide.

    The width in degrees grows towards the poles; it is taken at the edge nearer
    to one.  At a pole one cell remains.
    """
    edge = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * math.degrees(side), F.lit(90.0))
    sine = math.sin(side) / F.greatest(F.cos(F.radians(edge)), F.lit(1e-9))
    return F.when(sine >= 1, 1).otherwise(F.greatest(F.floor(2 * math.pi / F.asin(F.least(sine, F.lit(1.0)))), F.lit(1))).cast("long")


def _cell(lng: Column, cells: Column) -> Column:
    return F.floor((lng + 180) / 360 * cells)


def _with_cells_of_followers(rows: DataFrame, reach: float, side: float, follow_micros: int) -> DataFrame:
    """Each accident once per ``slot, band, cell`` in which one that followed it may lie."""
    lat, lng, started = F.col("start_lat"), F.col("start_lng"), F.unix_micros("start_time")
    height, up = math.degrees(side), math.degrees(reach)
    # How far east or west a point within reach can lie; near a pole, anywhere.
    across = F.when(F.abs(lat) + up >= 90, 180.0).otherwise(F.degrees(F.asin(F.least(math.sin(reach) / F.cos(F.radians(lat)), F.lit(1.0)))))
    slots = F.sequence(F.floor(started / (CELL_SPAN * follow_micros)), F.floor((started + follow_micros) / (CELL_SPAN * follow_micros)))
    bands = F.sequence(F.floor((lat - up) / height), F.floor((lat + up) / height))
    cells = F.col("cells")
    west, east = _cell(lng - F.col("across"), cells), _cell(lng + F.col("across"), cells)
    around = F.transform(F.sequence(west, F.least(east, west + cells - 1)), lambda cell: F.pmod(cell, cells))
    return (rows.select("*", across.alias("across"), slots.alias("slots"), F.explode(bands).alias("band"))
            .withColumn("cells", _cells_around(F.col("band"), side))
            .select(*rows.columns, "slots", "band", F.explode(around).alias("cell"))
            .select(*rows.columns, F.explode("slots").alias("slot"), "band", "cell"))


def secondary(accidents: DataFrame, nearby_km: float = NEARBY_KM, follow_seconds: int = FOLLOW_SECONDS) -> DataFrame:
    """Accidents that started within ``follow_seconds`` after another one at most ``nearby_km`` away.

    Adds ``n_primary``, the number of ids it followed, and ``primary_id``, the
    one that started last (the first id among equals).  Rows without an id, a
    start time or a valid position are left out; repeated rows count once.
    """
    own, place = ["id", "start_time", "start_lat", "start_lng"], ["slot", "band", "cell"]
    rows = (accidents.where("id is not null and start_time is not null and start_lat between -90 and 90 and start_lng between -180 and 180")
            .select(*own).distinct())
    reach = nearby_km / EARTH_RADIUS_KM * 1.0001  # slightly wide, so that rounding loses no pair at the edge
    side = min(CELL_SIDE * reach, math.pi / 2)
    follow_micros = follow_seconds * 1_000_000
    band = F.floor(F.col("start_lat") / math.degrees(side))
    cells = _cells_around(band, side)
    # Longitude 180 is the same meridian as -180 and belongs to the first cell.
    later = rows.select(*own, F.floor(F.unix_micros("start_time") / (CELL_SPAN * follow_micros)).alias("slot"),
                        band.alias("band"), F.pmod(_cell(F.col("start_lng"), cells), cells).alias("cell"))
    earlier = _with_cells_of_followers(rows, reach, side, follow_micros).withColumnsRenamed(
        {"id": "a_id", "start_time": "a_time", "start_lat": "a_lat", "start_lng": "a_lng"})
    waited = F.unix_micros("start_time") - F.unix_micros("a_time")
    # Spark takes the copies for no larger than the accidents and might broadcast them, after which the pairs would have to move.
    pairs = later.join(earlier.hint("merge"), place).where(
        (waited > 0) & (waited <= follow_micros) & (F.abs(F.col("start_lat") - F.col("a_lat")) <= math.degrees(reach))
        & (F.col("id") != F.col("a_id")) & (distance_km("a_lat", "a_lng", "start_lat", "start_lng") <= nearby_km))
    # Grouped by place too, the pairs stay where the join has put them.
    return (pairs.groupBy(*place, *own, "a_id").agg(F.max("a_time").alias("a_time"))
            .groupBy(*place, *own).agg(F.count("*").alias("n_primary"),
                                       F.min(F.struct(-F.unix_micros("a_time"), "a_id"))["a_id"].alias("primary_id"))
            .drop(*place))

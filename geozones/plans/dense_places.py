"""What the dense places of the clean table are: their words, visitors, outlines and the ways between them.

Dense places are the zones of ``dbscan_zones``. Every job cleans the export and
finds the zones once, and works on the written result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geozones.functions.geo import micro_degree_cell
from geozones.functions.numbers import parse_int
from geozones.operators.density import density_zones
from geozones.plans.cleaning import tagged_lines
from geozones.session import job_folder, written
from geozones.sources.files import write_text_file

RADIUS_KM = 0.05
MIN_PHOTOS = 10
KEYWORDS = 10
# Longest stay of a tourist within a year, from the first to the last photo.
TOURIST_DAYS = 30
# A published cell counts photos of at least so many people.
MIN_OWNERS = 10
LEVELS = 10


def kept_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The kept lines with their place, owner, tags and time of capture."""
    hour, minute = parse_int("date_taken_hour"), parse_int("date_taken_minute")
    kept = tagged_lines(spark, base_dir, duplicates=False).where(F.col("reason") == "kept")
    return kept.select("row_seq", "owner", "tags", "taken_date", F.col("lat_value").alias("lat"),
                       F.col("long_value").alias("long"),
                       F.when(hour.between(0, 23) & minute.between(0, 59), 60 * hour + minute).alias("minute"))


def zoned_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    """``kept_photos`` with their dense place in ``zone``, null for scattered ones."""
    photos = written(kept_photos(spark, base_dir), "kept-photos")
    return written(density_zones(photos, "row_seq", RADIUS_KM, MIN_PHOTOS), "zoned-photos")


def keywords(photos: DataFrame, most: int = KEYWORDS) -> DataFrame:
    """``(zone, rank, tag, n_photos, score)``: the tags that most set a zone's photos apart from all photos.

    A photo's tags are its text split at commas, in lower case, without outer
    blanks, each once. With p the share of the zone's photos that carry a tag
    and q that of all photos, the score is p * ln(p / q); only scores above 0
    count. Ties go to the tag that comes first.
    """
    tags = F.transform(F.split("tags", ","), lambda t: F.regexp_replace(F.lower(t), r"(?U)^\s+|\s+$", ""))
    each = photos.select("zone", F.explode(F.array_distinct(F.filter(tags, lambda t: t != ""))).alias("tag"))
    held = written(each.groupBy("zone", "tag").agg(F.count("*").alias("n_photos")), "zone-tags")
    everywhere = held.groupBy("tag").agg(F.sum("n_photos").alias("n_tag"))
    sizes = photos.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.count("*").alias("n_zone"))
    p, q = F.col("n_photos") / F.col("n_zone"), F.col("n_tag") / F.lit(photos.count())
    # Spark keeps each task's first ranks before it brings a zone together, so no task sorts a whole zone.
    rank = F.row_number().over(Window.partitionBy("zone").orderBy(F.desc("score"), "tag"))
    return held.join(everywhere, "tag").join(sizes, "zone").withColumn("score", p * F.log(p / q)) \
        .where(F.col("score") > 0).withColumn("rank", rank).where(F.col("rank") <= most) \
        .select("zone", "rank", "tag", "n_photos", "score")


def zone_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each dense place is about: its ten most telling tags."""
    return keywords(zoned_photos(spark, base_dir))


def tourist_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dense places by number of tourists, with their centre and tags.

    An owner is a tourist of a calendar year if their photos of that year, in
    any place, span at most 30 days, and a resident otherwise.
    """
    photos = zoned_photos(spark, base_dir).withColumn("year", F.year("taken_date"))
    owned = photos.where(F.col("owner").isNotNull())
    stays = owned.groupBy("owner", "year").agg(
        (F.datediff(F.max("taken_date"), F.min("taken_date")) <= TOURIST_DAYS).alias("tourist"))
    visits = owned.where(F.col("zone").isNotNull()).select("zone", "owner", "year").distinct() \
        .join(stays, ["owner", "year"]).groupBy("zone") \
        .agg(F.count_if("tourist").alias("n_tourists"), F.count_if(~F.col("tourist")).alias("n_residents"))
    places = photos.where(F.col("zone").isNotNull()).groupBy("zone").agg(
        F.count("*").alias("n_photos"), F.avg("lat").alias("center_lat"), F.avg("long").alias("center_long"))
    tags = keywords(photos).groupBy("zone").agg(F.sort_array(F.collect_list(F.struct("rank", "tag"))).alias("ranked"))
    none = F.lit(0).cast("long")
    found = places.join(visits, "zone", "left").join(tags, "zone", "left").select(
        "zone", "n_photos", F.coalesce("n_tourists", none).alias("n_tourists"),
        F.coalesce("n_residents", none).alias("n_residents"), "center_lat", "center_long",
        F.coalesce(F.transform("ranked", lambda t: t["tag"]), F.array().cast("array<string>")).alias("tags"))
    rank = F.row_number().over(Window.orderBy(F.desc("n_tourists"), "zone"))  # one row for each place
    return found.select(rank.alias("rank"), "*")


def place_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often, and by how many owners, one dense place is followed by another within an owner's day."""
    counted = zoned_photos(spark, base_dir).where("zone IS NOT NULL AND owner IS NOT NULL AND minute IS NOT NULL")
    day = Window.partitionBy("owner", "taken_date").orderBy("minute", "row_seq")
    moves = counted.select("owner", F.lag("zone").over(day).alias("from_zone"), F.col("zone").alias("to_zone")) \
        .where(F.col("from_zone") != F.col("to_zone"))
    return moves.groupBy("from_zone", "to_zone", "owner").agg(F.count("*").alias("n")) \
        .groupBy("from_zone", "to_zone").agg(F.sum("n").alias("n_moves"), F.count("*").alias("n_owners"))


def hull_corners(positions: pd.DataFrame) -> pd.DataFrame:
    """The corners of the convex hull of whole-number positions ``(x, y)``, counter-clockwise from the westernmost."""
    points = sorted(set(zip(positions["x"].tolist(), positions["y"].tolist())))

    def side(way: list[tuple[int, int]]) -> list[tuple[int, int]]:
        corners: list[tuple[int, int]] = []
        for x, y in way:
            while len(corners) > 1:
                (ax, ay), (bx, by) = corners[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                corners.pop()  # a turn to the right, or none: not a corner
            corners.append((x, y))
        return corners[:-1]

    corners = side(points) + side(points[::-1]) if len(points) > 1 else points
    return pd.DataFrame({"zone": positions["zone"].iloc[0], "corner_no": range(1, len(corners) + 1),
                         "x": [x for x, _ in corners], "y": [y for _, y in corners]})


def outlines(photos: DataFrame) -> DataFrame:
    """``(zone, corner_no, lat, long)``: each zone's convex outline on a flat map of whole micro-degrees.

    Only the southern- and northernmost position of each meridian can be
    corners, so a task gets few of a zone's photos.
    """
    x, y = (F.round(F.col(c) * 1e6).cast("long") for c in ("long", "lat"))
    ends = photos.where(F.col("zone").isNotNull()).groupBy("zone", x.alias("x")) \
        .agg(F.min(y).alias("south"), F.max(y).alias("north")) \
        .select("zone", "x", F.explode(F.array("south", "north")).alias("y"))
    corners = ends.groupBy("zone").applyInPandas(hull_corners, "zone long, corner_no int, x long, y long")
    return corners.select("zone", "corner_no", (F.col("y") / 1e6).alias("lat"), (F.col("x") / 1e6).alias("long"))


def geojson_lines(corners: DataFrame) -> DataFrame:
    """A GeoJSON collection as text, with a line for each zone: a polygon, or a line or point if it has no area."""
    listed = corners.groupBy("zone").agg(F.sort_array(F.collect_list(F.struct("corner_no", "long", "lat"))).alias("c"))
    places = F.transform("c", lambda p: F.concat(F.lit("["), p["long"].cast("decimal(9,6)").cast("string"), F.lit(","),
                                                 p["lat"].cast("decimal(9,6)").cast("string"), F.lit("]")))
    way = F.array_join(places, ",")
    geometry = F.when(F.size("c") == 1, F.concat(F.lit('"Point","coordinates":'), way)) \
        .when(F.size("c") == 2, F.concat(F.lit('"LineString","coordinates":['), way, F.lit("]"))) \
        .otherwise(F.concat(F.lit('"Polygon","coordinates":[['), way, F.lit(","), F.get(places, F.lit(0)), F.lit("]]")))
    number = F.row_number().over(Window.orderBy("zone"))  # one row for each zone
    features = listed.select(number.alias("n"), F.concat(
        F.when(number > 1, ",").otherwise(""), F.lit('{"type":"Feature","properties":{"zone":'), F.col("zone").cast("string"),
        F.lit('},"geometry":{"type":'), geometry, F.lit("}}")).alias("line"))
    ends = corners.sparkSession.createDataFrame(
        [(0, '{"type":"FeatureCollection","features":['), (2**31 - 1, "]}")], "n int, line string")
    return features.unionByName(ends).orderBy("n").select("line")


def zone_outlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outline of each dense place; also written as GeoJSON."""
    corners = written(outlines(zoned_photos(spark, base_dir)), "outlines")
    write_text_file(geojson_lines(corners), f"{job_folder(spark, 'zone_outlines')}/geojson")
    return corners


def private_density_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Photo counts in cells as small as possible, each with photos of at least ten people.

    From a fine grid on, cells with enough owners are published and their photos
    set aside; what is left goes on to cells twice as wide.
    """
    left = written(kept_photos(spark, base_dir).groupBy(
        micro_degree_cell("lat").alias("cell_lat"), micro_degree_cell("long").alias("cell_long"), "owner")
        .agg(F.count("*").alias("n")), "cell-owners")
    cell, published = ["cell_lat", "cell_long"], []
    for level in range(LEVELS):
        if level:
            left = left.groupBy(*[F.floor(F.col(c) / 2).alias(c) for c in cell], "owner").agg(F.sum("n").alias("n"))
        found = written(left.groupBy(*cell).agg(F.sum("n").alias("n_photos"), F.count("owner").alias("n_owners"))
                        .where(F.col("n_owners") >= MIN_OWNERS).select(F.lit(level).alias("level"), "*"), "published-cells")
        published.append(found)
        left = written(left.join(found, cell, "left_anti"), "cell-owners")
    result = published[0]
    for cells in published[1:]:
        result = result.unionByName(cells)
    return result

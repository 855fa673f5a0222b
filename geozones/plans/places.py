"""Jobs over the clean photos: distances, study areas, owners, density cells and marker maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geozones.functions.dates import date_from_parts, month_start
from geozones.functions.display import MAP_CENTER, popup
from geozones.functions.geo import haversine_km, lat_lon_from_vector, mercator_cell, micro_degree_cell, unit_vector
from geozones.operators.areas import MAX_INLINE_PLACES, collect_bounded, with_area_membership, with_nearest_center
from geozones.operators.dedup import FIRST_FLAG, first_rows, flag_first_rows
from geozones.operators.sampling import sample_exact
from geozones.plans.cleaning import TAGGED_LINES_CTE as _T
from geozones.plans.cleaning import clean_table
from geozones.sources.tables import photo_owners, study_areas

# ---------------------------------------------------------------- geometry


def distance_from_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle km of every kept photo from the map centre."""
    clean = clean_table(spark, base_dir)
    return clean.select("row_seq", haversine_km("lat", "long", MAP_CENTER[0], MAP_CENTER[1]).alias("distance_km"))


def area_centers(spark: SparkSession, base_dir: str) -> list[dict]:
    """Study-area centres with both coordinates, collected under a checked bound."""
    areas = study_areas(spark, base_dir).where(F.col("center_lat").isNotNull() & F.col("center_lon").isNotNull())
    rows = collect_bounded(areas.select("area_id", F.col("center_lat").alias("lat"),
                                        F.col("center_lon").alias("long")), MAX_INLINE_PLACES)
    return rows


def with_nearest_area(spark: SparkSession, base_dir: str, points: DataFrame) -> DataFrame:
    """Adds ``area_id`` and ``distance_km`` of the nearest study-area centre (ties to the lowest id)."""
    return with_nearest_center(points, area_centers(spark, base_dir), "lat", "long", id_key="area_id",
                               metric="haversine", out_id="area_id", out_dist="distance_km")


def nearest_area_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept photo's nearest study-area centre by great-circle distance."""
    clean = clean_table(spark, base_dir).select("row_seq", "lat", "long")
    return with_nearest_area(spark, base_dir, clean).select("row_seq", "area_id", "distance_km")


def unit_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept photo on the unit sphere, and the latitude and longitude recovered from it."""
    clean = clean_table(spark, base_dir)
    x, y, z = unit_vector("lat", "long")
    vec = clean.select("row_seq", x.alias("x"), y.alias("y"), z.alias("z"))
    back_lat, back_long = lat_lon_from_vector("x", "y", "z")
    return vec.select("row_seq", "x", "y", "z", back_lat.alias("back_lat"), back_long.alias("back_long"))


def mean_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of kept photos and their mean latitude and longitude."""
    clean = clean_table(spark, base_dir)
    return clean.agg(F.count(F.lit(1)).cast("long").alias("n_points"),
                     F.avg("lat").alias("mean_lat"), F.avg("long").alias("mean_long"))


def approx_coordinate_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of latitude and longitude from mergeable quantile sketches (rank error 1/accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    clean = clean_table(spark, base_dir)
    agg = clean.agg(F.percentile_approx("lat", qs, accuracy).alias("lat_q"),
                    F.percentile_approx("long", qs, accuracy).alias("long_q"))
    q_arr = F.array(*[F.lit(q) for q in qs])
    return agg.select(F.inline(F.arrays_zip(q_arr.alias("q"), F.col("lat_q"), F.col("long_q")))).select(
        F.col("q").cast("double"), F.col("lat_q").cast("double"), F.col("long_q").cast("double"))


def sample_points(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 0) -> DataFrame:
    """An exact-size, seeded sample of kept photos."""
    clean = clean_table(spark, base_dir).select("row_seq", "id", "lat", "long")
    return sample_exact(clean, n, seed)


# ---------------------------------------------------------------- study areas


def _area_members(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    clean = clean_table(spark, base_dir).select("lat", "long", *cols)
    return with_area_membership(clean, study_areas(spark, base_dir))


def photos_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept photos and distinct owners inside each study area's box, zero counts included."""
    members = _area_members(spark, base_dir, ["owner"])
    counts = members.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("owner").alias("o"))
    areas = study_areas(spark, base_dir).select("area_id", "name")
    return areas.join(counts, "area_id", "left").select(
        "area_id", "name", F.coalesce("n", F.lit(0)).cast("long").alias("n_photos"),
        F.coalesce("o", F.lit(0)).cast("long").alias("n_owners"))


def approx_distinct_owners_per_area(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Photos per area and a HyperLogLog++ estimate of distinct owners (relative sd ``rsd``)."""
    members = _area_members(spark, base_dir, ["owner"])
    counts = members.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.approx_count_distinct("owner", rsd).alias("o"))
    areas = study_areas(spark, base_dir).select("area_id")
    return areas.join(counts, "area_id", "left").select(
        "area_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_photos"),
        F.coalesce("o", F.lit(0)).cast("long").alias("n_owners_est"))


def area_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept photos and distinct owners per study area and month of capture."""
    members = _area_members(spark, base_dir, ["owner", "date_taken_year", "date_taken_month", "date_taken_day"])
    month = month_start(date_from_parts("date_taken_year", "date_taken_month", "date_taken_day"))
    return members.groupBy("area_id", month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_photos"), F.count_distinct("owner").cast("long").alias("n_owners"))


# ---------------------------------------------------------------- owners


def _owner_counts(clean: DataFrame) -> DataFrame:
    """Kept photos per owner text (null owner one row), aggregated before any join."""
    return clean.groupBy("owner").agg(F.count(F.lit(1)).alias("n_photos"))


def owner_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner: kept photos, distinct capture days, first and last capture date and the span."""
    clean = clean_table(spark, base_dir).where(F.col("owner").isNotNull())
    taken = date_from_parts("date_taken_year", "date_taken_month", "date_taken_day")
    per = clean.select("owner", taken.alias("taken")).groupBy("owner").agg(
        F.count(F.lit(1)).cast("long").alias("n_photos"),
        F.count_distinct("taken").cast("long").alias("active_days"),
        F.min("taken").alias("first_taken"), F.max("taken").alias("last_taken"))
    return per.withColumn("span_days", F.datediff("last_taken", "first_taken").cast("int"))


def top_owners(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` owners with most kept photos and their share of all kept photos."""
    clean = clean_table(spark, base_dir)
    counts = _owner_counts(clean).persist()
    total = counts.agg(F.sum("n_photos")).collect()[0][0] or 0
    top = counts.where(F.col("owner").isNotNull()).orderBy(F.desc("n_photos"), F.asc("owner")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_photos"), F.asc("owner"))))
    return ranked.select(F.col("rank").cast("int"), "owner", F.col("n_photos").cast("long"),
                         (F.col("n_photos") / F.lit(float(total) if total else None)).alias("share"))


def photos_by_home_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept photos and distinct owners by the owner's declared home city (trimmed, lower-cased)."""
    counts = _owner_counts(clean_table(spark, base_dir))
    owners = photo_owners(spark, base_dir).select("owner", "home_city")
    city = F.lower(F.regexp_replace("home_city", r"(?U)^\s+|\s+$", ""))
    joined = counts.join(owners, "owner", "left").select("owner", "n_photos", city.alias("city"))
    return joined.groupBy("city").agg(F.sum("n_photos").cast("long").alias("n_photos"),
                                      F.count_distinct("owner").cast("long").alias("n_owners"))


def owner_join_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner texts among kept photos (null included) with no profile row, and their photo counts."""
    counts = _owner_counts(clean_table(spark, base_dir))
    owners = photo_owners(spark, base_dir).select("owner")
    return counts.join(owners, "owner", "left_anti").select("owner", F.col("n_photos").cast("long"))


# ---------------------------------------------------------------- density cells


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_table(spark, base_dir)
    return clean.select(micro_degree_cell("lat").alias("cell_lat"), micro_degree_cell("long").alias("cell_long"),
                        "owner")


def density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept photos and distinct owners per 0.001-degree cell."""
    return _cells(spark, base_dir).groupBy("cell_lat", "cell_long").agg(
        F.count(F.lit(1)).cast("long").alias("n_photos"), F.count_distinct("owner").cast("long").alias("n_owners"))


def top_dense_cells(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` densest 0.001-degree cells, ranked, with their centres."""
    counts = _cells(spark, base_dir).groupBy("cell_lat", "cell_long").agg(F.count(F.lit(1)).alias("n_photos"))
    order = [F.desc("n_photos"), F.asc("cell_lat"), F.asc("cell_long")]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "cell_lat", "cell_long", F.col("n_photos").cast("long"),
                         ((F.col("cell_lat") + 0.5) / 1000.0).alias("center_lat"),
                         ((F.col("cell_long") + 0.5) / 1000.0).alias("center_long"))


# ---------------------------------------------------------------- marker map


def markers(clean: DataFrame) -> DataFrame:
    """One marker per distinct photo id (first copy) with coordinates."""
    firsts = first_rows(clean, "id", "row_seq")
    return firsts.where(F.col("lat").isNotNull() & F.col("long").isNotNull())


def marker_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map markers of the clean photos with a 'Photo ID' popup."""
    m = markers(clean_table(spark, base_dir))
    return m.select("row_seq", "lat", "long", popup("Photo ID: ", "id").alias("popup"))


MARKER_ZOOMS = tuple(range(10, 19))


def marker_cells(spark: SparkSession, base_dir: str, zooms=MARKER_ZOOMS, cell_px: int = 80) -> DataFrame:
    """Markers per screen cell at each zoom level, with the cell's mean position.

    Points are binned once at the deepest zoom; a cell at a shallower zoom is
    that cell index shifted right by the zoom difference (world pixels halve
    exactly with each level), so the 9 levels come from rolling up the deepest
    cells instead of re-binning every marker 9 times.
    """
    top = max(zooms)
    m = markers(clean_table(spark, base_dir))
    cx, cy = mercator_cell("lat", "long", top, cell_px)
    deep = m.select(cx.cast("long").alias("cx"), cy.cast("long").alias("cy"), "lat", "long").groupBy("cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("slat"), F.sum("long").alias("slong"))
    levels = deep.select("*", F.explode(F.array(*[F.lit(z) for z in zooms])).alias("zoom"))
    rolled = levels.select(
        F.col("zoom").cast("int"),
        F.expr(f"shiftright(cx, CAST({top} - zoom AS INT))").alias("cell_x"),
        F.expr(f"shiftright(cy, CAST({top} - zoom AS INT))").alias("cell_y"), "n", "slat", "slong")
    return rolled.groupBy("zoom", "cell_x", "cell_y").agg(
        F.sum("n").cast("long").alias("n_markers"),
        (F.sum("slat") / F.sum("n")).alias("mean_lat"), (F.sum("slong") / F.sum("n")).alias("mean_long"))


def layer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, rows after dedup by id and markers drawn for the marker map."""
    clean = clean_table(spark, base_dir).select("row_seq", "id", "lat", "long")
    first = F.col(FIRST_FLAG)
    flagged = flag_first_rows(clean, "id", "row_seq")
    return flagged.agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.count_if(first).cast("long").alias("after_dedup"),
        F.count_if(first & F.col("lat").isNotNull() & F.col("long").isNotNull()).cast("long").alias("drawn"))



# ---------------------------------------------------------------- result SQL (DuckDB dialect)



_CLEAN = f"""WITH {_T},
clean AS (SELECT row_seq, id, owner, title, tags, date_taken_year, date_taken_month, date_taken_day,
                 date_upload_year, date_upload_month, date_upload_day, lat_value AS lat, long_value AS long,
                 taken_date FROM t WHERE reason = 'kept')"""

MEAN_CENTER_SQL = f"""{_CLEAN}
SELECT CAST(count(*) AS BIGINT) AS n_points, avg(lat) AS mean_lat, avg(long) AS mean_long FROM clean"""

_MEMBERS = f"""{_CLEAN},
m AS (SELECT a.area_id, c.* FROM clean c JOIN study_areas a
      ON c.lat BETWEEN a.lat_min AND a.lat_max AND c.long BETWEEN a.lon_min AND a.lon_max)"""

PHOTOS_PER_AREA_SQL = f"""{_MEMBERS}
SELECT a.area_id, a.name, CAST(count(m.area_id) AS BIGINT) AS n_photos,
       CAST(count(DISTINCT m.owner) AS BIGINT) AS n_owners
FROM study_areas a LEFT JOIN m ON a.area_id = m.area_id GROUP BY a.area_id, a.name"""

AREA_MONTHLY_COUNTS_SQL = f"""{_MEMBERS}
SELECT area_id, CAST(date_trunc('month', taken_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_photos,
       CAST(count(DISTINCT owner) AS BIGINT) AS n_owners
FROM m GROUP BY 1, 2"""

OWNER_ACTIVITY_SQL = f"""{_CLEAN}
SELECT owner, CAST(count(*) AS BIGINT) AS n_photos, CAST(count(DISTINCT taken_date) AS BIGINT) AS active_days,
       min(taken_date) AS first_taken, max(taken_date) AS last_taken,
       CAST(date_diff('day', min(taken_date), max(taken_date)) AS INTEGER) AS span_days
FROM clean WHERE owner IS NOT NULL GROUP BY owner"""

TOP_OWNERS_SQL = f"""{_CLEAN},
o AS (SELECT owner, count(*) AS n FROM clean WHERE owner IS NOT NULL GROUP BY owner)
SELECT CAST(row_number() OVER (ORDER BY n DESC, owner ASC) AS INTEGER) AS rank, owner, CAST(n AS BIGINT) AS n_photos,
       n / (SELECT count(*) FROM clean) AS share
FROM o ORDER BY n DESC, owner ASC LIMIT 20"""

PHOTOS_BY_HOME_CITY_SQL = f"""{_CLEAN},
j AS (SELECT c.owner, lower(regexp_replace(p.home_city, '^\\s+|\\s+$', '', 'g')) AS city
      FROM clean c LEFT JOIN photo_owners p ON c.owner = p.owner)
SELECT city, CAST(count(*) AS BIGINT) AS n_photos, CAST(count(DISTINCT owner) AS BIGINT) AS n_owners
FROM j GROUP BY city"""

OWNER_JOIN_ORPHANS_SQL = f"""{_CLEAN}
SELECT owner, CAST(count(*) AS BIGINT) AS n_photos FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM photo_owners p WHERE p.owner = c.owner) GROUP BY owner"""

_CELLS = f"""{_CLEAN},
g AS (SELECT CAST(floor(CAST(round(lat * 1e6) AS BIGINT) / 1000) AS BIGINT) AS cell_lat,
             CAST(floor(CAST(round(long * 1e6) AS BIGINT) / 1000) AS BIGINT) AS cell_long, owner FROM clean)"""

DENSITY_GRID_SQL = f"""{_CELLS}
SELECT cell_lat, cell_long, CAST(count(*) AS BIGINT) AS n_photos, CAST(count(DISTINCT owner) AS BIGINT) AS n_owners
FROM g GROUP BY 1, 2"""

TOP_DENSE_CELLS_SQL = f"""{_CELLS},
c AS (SELECT cell_lat, cell_long, count(*) AS n FROM g GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, cell_lat, cell_long) AS INTEGER) AS rank, cell_lat, cell_long,
       CAST(n AS BIGINT) AS n_photos, (cell_lat + 0.5) / 1000.0 AS center_lat, (cell_long + 0.5) / 1000.0 AS center_long
FROM c ORDER BY n DESC, cell_lat, cell_long LIMIT 50"""

MARKER_LAYER_SQL = f"""{_CLEAN}
SELECT row_seq, lat, long, 'Photo ID: ' || coalesce(id, '') AS popup FROM clean
WHERE row_seq IN (SELECT min(row_seq) FROM clean GROUP BY id) AND lat IS NOT NULL AND long IS NOT NULL"""

LAYER_COUNTS_SQL = f"""{_CLEAN}
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT id FROM clean)) AS BIGINT) AS after_dedup,
       CAST((SELECT count(*) FROM clean WHERE row_seq IN (SELECT min(row_seq) FROM clean GROUP BY id)
             AND lat IS NOT NULL AND long IS NOT NULL) AS BIGINT) AS drawn
FROM clean"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN ({h}) > 1.0 THEN 1.0 ELSE ({h}) END)))"


CLEAN_CTE = _CLEAN

DISTANCE_FROM_CENTER_SQL = f"""{_CLEAN}
SELECT row_seq, {_haversine_sql('lat', 'long', '45.75', '4.85')} AS distance_km FROM clean"""

NEAREST_AREA_CENTER_SQL = f"""{_CLEAN},
dist AS (SELECT c.row_seq, a.area_id, {_haversine_sql('c.lat', 'c.long', 'a.center_lat', 'a.center_lon')} AS km
         FROM clean c CROSS JOIN study_areas a WHERE a.center_lat IS NOT NULL AND a.center_lon IS NOT NULL)
SELECT row_seq, area_id, km AS distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY row_seq ORDER BY km, area_id) AS rn FROM dist) WHERE rn = 1"""

UNIT_VECTORS_SQL = f"""{_CLEAN},
v AS (SELECT row_seq, cos(radians(lat)) * cos(radians(long)) AS x, cos(radians(lat)) * sin(radians(long)) AS y,
             sin(radians(lat)) AS z FROM clean)
SELECT row_seq, x, y, z, degrees(asin(z / sqrt(x * x + y * y + z * z))) AS back_lat, degrees(atan2(y, x)) AS back_long
FROM v"""

# Per zoom, straight from the Web Mercator formulas (the job rolls the deepest
# zoom up instead; scaling by powers of two is exact, so both give the same cells).
MARKER_CELLS_SQL = f"""{_CLEAN},
mk AS (SELECT * FROM clean WHERE row_seq IN (SELECT min(row_seq) FROM clean GROUP BY id)
       AND lat IS NOT NULL AND long IS NOT NULL),
z AS (SELECT range AS zoom FROM range(10, 19)),
c AS (SELECT z.zoom,
        CAST(floor((mk.long + 180.0) / 360.0 * (256.0 * pow(2.0, z.zoom)) / 80) AS BIGINT) AS cell_x,
        CAST(floor((1.0 - ln(tan(radians(mk.lat)) + 1.0 / cos(radians(mk.lat))) / pi()) / 2.0
                   * (256.0 * pow(2.0, z.zoom)) / 80) AS BIGINT) AS cell_y,
        mk.lat, mk.long
      FROM mk CROSS JOIN z)
SELECT CAST(zoom AS INTEGER) AS zoom, cell_x, cell_y, CAST(count(*) AS BIGINT) AS n_markers,
       avg(lat) AS mean_lat, avg(long) AS mean_long
FROM c GROUP BY 1, 2, 3"""

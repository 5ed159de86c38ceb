"""Which municipality a point lies in: GeoJSON areas behind a grid of square cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.operators.follow_up import school_positions
from boletim.operators.marts import latest_release

# Side of a grid cell in degrees, about 28 km: most municipalities lie in a few cells.
CELL = 0.25

POLYGON = "struct<type: string, coordinates: array<array<array<double>>>>"


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL).cast("int")


def municipality_areas(municipalities: DataFrame) -> DataFrame:
    """The edges of every municipality whose geometry is a GeoJSON Polygon, with their bounds.

    An edge joins two neighbouring positions of one ring.  Municipalities
    without a geometry, or with any other text, are left out.
    """
    shape = F.from_json("geometry", POLYGON)
    rings = municipalities.select(F.col("CO_MUNICIPIO").alias("codigo_municipio"), shape.alias("shape")).where(
        F.col("shape.type") == "Polygon"
    )

    def edges(ring: Column) -> Column:
        ends = F.slice(ring, F.lit(2), F.greatest(F.size(ring) - 1, F.lit(0)))
        joined = F.zip_with(
            F.slice(ring, F.lit(1), F.greatest(F.size(ring) - 1, F.lit(0))),
            ends,
            lambda a, b: F.struct(
                F.get(a, 0).alias("x1"), F.get(a, 1).alias("y1"), F.get(b, 0).alias("x2"), F.get(b, 1).alias("y2")
            ),
        )
        return joined

    areas = rings.select("codigo_municipio", F.flatten(F.transform("shape.coordinates", edges)).alias("edges"))
    return areas.where(F.size("edges") > 0).select(
        "codigo_municipio",
        "edges",
        F.array_min("edges.x1").alias("west"),
        F.array_max("edges.x1").alias("east"),
        F.array_min("edges.y1").alias("south"),
        F.array_max("edges.y1").alias("north"),
    )


def inside(edges: Column, x: Column, y: Column) -> Column:
    """True when a ray from (x, y) to the east crosses the edges an odd number of times."""

    def crossed(edge: Column) -> Column:
        meets = edge["x1"] + F.try_divide((edge["x2"] - edge["x1"]) * (y - edge["y1"]), edge["y2"] - edge["y1"])
        return ((edge["y1"] > y) != (edge["y2"] > y)) & (x < meets)

    return F.size(F.filter(edges, crossed)) % 2 == 1


def areas_of_points(points: DataFrame, areas: DataFrame, key: str) -> DataFrame:
    """The codes of all areas that hold each point, as the sorted list `found_in`; points in none have no row.

    Both sides meet in the cells of a grid, so a point is tested only against
    areas whose bounds touch its cell.  `key` names the points, which have a
    latitude and a longitude.
    """
    columns = F.sequence(_cell(F.col("west")), _cell(F.col("east")))
    rows = F.sequence(_cell(F.col("south")), _cell(F.col("north")))
    cells = areas.withColumn("cell_x", F.explode(columns)).withColumn("cell_y", F.explode(rows))
    placed = points.select(
        key, "latitude", "longitude", _cell(F.col("longitude")).alias("cell_x"), _cell(F.col("latitude")).alias("cell_y")
    )
    near = placed.join(cells.select("cell_x", "cell_y", "codigo_municipio", "edges"), ["cell_x", "cell_y"])
    held = near.where(inside(F.col("edges"), F.col("longitude"), F.col("latitude")))
    return held.groupBy(key).agg(F.sort_array(F.collect_set("codigo_municipio")).alias("found_in"))


def misplaced_schools(census: DataFrame, locations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Schools surveyed outside the municipality of their latest census row, and where they were found.

    Schools without a usable position, or whose municipality has no area, are
    left out.  Within a millionth of a degree of a border either answer is right.
    """
    latest = latest_release(
        census.select("CO_ENTIDADE", "ano", "updated_at", "CO_MUNICIPIO"), ("CO_ENTIDADE",), ("ano", "updated_at")
    )
    areas = municipality_areas(municipalities)
    schools = (
        latest.select(F.col("CO_ENTIDADE").alias("co_escola"), F.col("CO_MUNICIPIO").alias("codigo_municipio"))
        .join(school_positions(locations), "co_escola")
        .join(areas.select("codigo_municipio"), "codigo_municipio", "left_semi")
    )
    found = schools.join(areas_of_points(schools, areas, "co_escola"), "co_escola", "left")
    nowhere = F.array().cast("array<string>")
    return found.select(
        "co_escola", "codigo_municipio", "latitude", "longitude", F.coalesce("found_in", nowhere).alias("found_in")
    ).where(~F.array_contains("found_in", F.col("codigo_municipio")))

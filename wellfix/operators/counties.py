"""Look up a well's county by its UWI or by its location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellfix.functions.identifiers import county_code
from wellfix.operators.shaping import with_pushdown_barrier
from wellfix.operators.skew import salted_join
from wellfix.scratch import reliable_checkpoint

_CELL_DEGREES = 0.125
# About 50 MB of edges.
_MAX_BROADCAST_EDGES = 1_000_000


def with_county_from_uwi(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add `county_name` and `state_code` for the county code in `uwi_10`, or nulls if there is no match."""
    # County codes are unique and have three digits, so at most 1,000 rows are broadcast.
    county_lookup = F.broadcast(
        counties.select("county_code", "county_name", "state_code")
    )
    return df.withColumn("county_code", county_code("uwi_10")).join(
        county_lookup, "county_code", "left"
    )


def _cell(degrees: str) -> str:
    return f"floor({degrees} / {_CELL_DEGREES}d)"


def _county_edges_by_cell(counties: DataFrame) -> DataFrame:
    """Index counties by the grid cells they may overlap, each with its boundary edges in the cell's grid row."""
    # Orient edges south to north so that adjacent counties get identical results for a shared edge.
    edges = counties.selectExpr(
        "county_code",
        "county_name",
        """inline(zip_with(
               slice(boundary, 1, size(boundary) - 1), slice(boundary, 2, size(boundary)),
               (p, q) -> named_struct('south', if(p.lat <= q.lat, p, q), 'north', if(p.lat <= q.lat, q, p))))""",
    )
    edges_by_row = edges.withColumn(
        "_row", F.expr(f"explode(sequence({_cell('south.lat')}, {_cell('north.lat')}))")
    )
    west = _cell("min(least(south.lon, north.lon))")
    east = _cell("max(greatest(south.lon, north.lon))")
    strips = edges_by_row.groupBy("county_code", "county_name", "_row").agg(
        F.expr("collect_list(struct(south, north)) AS edges"),
        F.expr(f"sequence({west}, {east}) AS columns"),
    )
    return (
        strips.withColumn("_column", F.explode("columns"))
        .groupBy("_row", "_column")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(county_code, county_name, edges))) AS _outlines"
            ),
            F.expr("sum(size(edges)) AS _edges"),
        )
    )


def with_containing_county(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add `located_county`: the county that contains `geom`, boundary included, or null.

    Ties on a shared boundary go to the lowest county code. Each point is joined to its grid cell for a
    ray casting point-in-polygon test, which counts the edges that cross its latitude to the east.
    """
    grid_index = reliable_checkpoint(_county_edges_by_cell(counties))
    cell_keys = {
        "_row": F.expr(_cell("geom.lat")),
        "_column": F.expr(_cell("geom.lon")),
    }
    if (
        grid_index.selectExpr("coalesce(sum(_edges), 0)").first()[0]
        <= _MAX_BROADCAST_EDGES
    ):
        joined = df.withColumns(cell_keys).join(
            F.broadcast(grid_index), list(cell_keys), "left"
        )
    else:
        joined = salted_join(
            df.withColumns(cell_keys), grid_index, list(cell_keys), "left"
        )

    cross_product = """(e.north.lon - e.south.lon) * (geom.lat - e.south.lat)
            - (geom.lon - e.south.lon) * (e.north.lat - e.south.lat)"""
    is_on_edge = f"""geom.lat >= e.south.lat AND geom.lat <= e.north.lat AND {cross_product} = 0d
        AND geom.lon >= least(e.south.lon, e.north.lon) AND geom.lon <= greatest(e.south.lon, e.north.lon)"""
    crosses_ray = (
        f"geom.lat >= e.south.lat AND geom.lat < e.north.lat AND {cross_product} > 0d"
    )
    contains = f"size(filter(c.edges, e -> {crosses_ray})) % 2 = 1 OR exists(c.edges, e -> {is_on_edge})"
    located = joined.selectExpr(
        *df.columns,
        f"get(filter(_outlines, c -> {contains}), 0).county_name AS located_county",
    )
    return with_pushdown_barrier(located, "located_county")

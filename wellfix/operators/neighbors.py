"""Exact spatial neighbor searches, implemented as equi-joins on grid cells.

Rows with identical coordinates are first aggregated into one site. Sites are assigned to cubic cells
in geocentric space, so the poles and the antimeridian need no special handling. A dense cell is
subdivided recursively, and the children of a leaf cell are its sites. A search traverses this
hierarchy with one join per level. At each level it prunes out-of-range cells, accepts whole cells that
need no expansion, and stops for queries that have reached sites. As a result, no join enumerates all
site pairs of a dense cell, dense areas only slow down nearby queries, and no candidate is missed. The
k-nearest-neighbor search skips the hierarchy and routes each query directly to its candidate blocks.

A site is a struct of `lon`, `lat`, `x`, `y` and `z`. All coordinates must be within the valid range.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellfix.functions.geodesy import MAX_GEODESIC_M, to_geocentric
from wellfix.operators.box_tree import ARC_CORRECTION_FACTOR, TOLERANCE_M
from wellfix.operators.geometry import with_distances
from wellfix.operators.nearest import find_nearest_candidates
from wellfix.operators.shaping import with_pushdown_barrier, union_all
from wellfix.operators.skew import salted_join, salted_block_join
from wellfix.scratch import reliable_checkpoint, staged

_AXES = "xyz"
# An Earth-centered cube with this edge length contains every point.
_GRID_EXTENT_M = float(2**24)
_DIVISIONS = 4
_MAX_SITES_PER_LEAF = 64
_MIN_CELL_SIZE_M = 1e-6


def with_location_key(df: DataFrame, column_name: str = "place") -> DataFrame:
    """Add a struct of the `lon` and `lat` of `geom`, the join key that identifies a site in search results."""
    return df.withColumn(column_name, F.expr("struct(geom.lon, geom.lat)"))


def _aggregate_by_location(
    df: DataFrame, by: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in passthrough_cols)
    return df.groupBy(*by, "geom.lon", "geom.lat").agg(
        F.expr("count(*) AS weight"), *min_aggs
    )


def _sites(locations: DataFrame, by: Sequence[str], column_name: str) -> DataFrame:
    axes = [
        (value + _GRID_EXTENT_M / 2).alias(axis)
        for axis, value in zip(_AXES, to_geocentric("lon", "lat"))
    ]
    return locations.select(
        *by, F.struct("lon", "lat", *axes).alias(column_name), "weight"
    )


def _norm_sql(component: str) -> str:
    """Return SQL for a vector's Euclidean norm. In the `component` template, `#` is the axis placeholder."""
    return f"sqrt({' + '.join('pow({}, 2d)'.format(component.replace('#', axis)) for axis in _AXES)})"


def _arc_upper_bound(chord: str) -> str:
    """Return SQL for an upper bound on the geodesic distance, given the chord length."""
    return f"({chord} + {ARC_CORRECTION_FACTOR}d * pow({chord}, 3d) + {TOLERANCE_M}d)"


def _furthest_corner_distance(site: str) -> str:
    return _norm_sql(f"greatest({site}.# - box.low_#, box.high_# - {site}.#)")


def _as_child_cells(sites: DataFrame) -> DataFrame:
    """Convert sites, tagged with their leaf's `level` and `cell`, to single-site cells one level below."""
    box = ", ".join(
        f"site.{axis} AS low_{axis}, site.{axis} AS high_{axis}" for axis in _AXES
    )
    return sites.withColumnRenamed("cell", "parent").selectExpr(
        "level + 1 AS level",
        "parent",
        "xxhash64(parent, site.lon, site.lat) AS cell",
        "site",
        f"struct({box}) AS box",
        "1L AS sites",
        "weight",
        f"{TOLERANCE_M}d AS extent",
    )


_DISTANCE_TO_SITE = _norm_sql("query.# - site.#")
_DISTANCE_TO_BOX = _norm_sql("greatest(box.low_# - query.#, query.# - box.high_#, 0d)")


class SiteGrid:
    """Spatial index on the `geom` column of `df`, for searches up to `radius_m` (unbounded if None).

    Searches only match rows with equal values in the non-null `by` columns. Results contain those
    columns, the query location `place`, and the matched location `found` with its `distance_m` and
    `weight` (the row count at that location).
    """

    def __init__(
        self, df: DataFrame, radius_m: float | None = None, by: Sequence[str] = ()
    ):
        self._by, self._radius = list(by), radius_m
        self._top = (
            _GRID_EXTENT_M if radius_m is None else 8 * (float(radius_m) + TOLERANCE_M)
        )
        self._rows = df

    @cached_property
    def _sites(self) -> DataFrame:
        return reliable_checkpoint(
            _sites(_aggregate_by_location(self._rows, self._by), self._by, "site")
        )

    @property
    def _depth(self) -> int:
        return self._divided[1]

    def within(
        self, queries: DataFrame | None = None, whole_if: str = "false"
    ) -> DataFrame:
        """Return all sites within the radius of each query's `geom`. Queries default to the grid's own sites.

        A cell that satisfies the SQL predicate `whole_if` is not expanded and yields a single row: a
        representative site with the cell's total weight. The predicate may reference the cell's `weight`
        and three distance upper bounds: `to_site` (query to representative), `to_all` (query to any
        site in the cell) and `extent` (representative to any other site in the cell).
        """
        bounds = {
            "to_site": F.expr(_arc_upper_bound(_DISTANCE_TO_SITE)),
            "to_all": F.expr(_arc_upper_bound(_furthest_corner_distance("query"))),
        }
        return self._descend(
            self._surrounding_cells(queries),
            lambda children: children.withColumns(bounds),
            whole_if,
        )

    def count_within(self, queries: DataFrame | None = None) -> DataFrame:
        """Count the rows within the radius of each `place` as `weight`, omitting places with no matches."""
        matches = self.within(queries, whole_if=f"to_all <= {self._radius}")
        return matches.groupBy(*self._by, "place").agg(F.sum("weight").alias("weight"))

    def nearest(
        self, queries: DataFrame, k: int, members: DataFrame | None = None
    ) -> DataFrame:
        """Return the sites of each query's `k` nearest rows, including ties at the cutoff.

        If `members` is given, each site is expanded to its member rows, each with a weight of 1. `members`
        must contain `k` of the grid's own rows per site (or all of them if the site has fewer), with the
        `by` columns, the location key as `found`, and any other columns to include in the result.
        """
        max_distance_m = (
            math.inf if self._radius is None else self._radius + TOLERANCE_M
        )
        join_keys = [*self._by, "found"]
        passthrough_cols = [] if members is None else members.drop(*join_keys).columns
        sites = reliable_checkpoint(
            _aggregate_by_location(self._rows, self._by, passthrough_cols)
        )
        candidates = find_nearest_candidates(
            sites,
            _aggregate_by_location(queries, self._by),
            self._by,
            k,
            max_distance_m,
        )
        distances = self._measure([candidates], passthrough_cols)
        if members is not None:
            # Single-row sites already have their passthrough columns, so only multi-row sites need a join.
            distances = reliable_checkpoint(distances)
            colocated = salted_join(
                distances.filter("weight > 1").drop(*passthrough_cols),
                members,
                join_keys,
            )
            distances = distances.filter("weight = 1").unionByName(
                colocated.withColumn("weight", F.lit(1))
            )
        query_window = Window.partitionBy(*self._by, "place")
        closer_count = F.sum("weight").over(query_window) - F.sum("weight").over(
            query_window.orderBy(F.desc("distance_m"))
        )
        ranked = distances.withColumn("_nearer", closer_count)
        return ranked.filter(f"_nearer < {k}").drop("_nearer")

    def diameters(self) -> DataFrame:
        """Return the maximum pairwise site distance in each `by` group as `diameter_m`.

        Uses branch and bound: a cell pair is expanded only if it could exceed the current maximum.
        """
        root_cell = F.expr(
            "struct(0d AS lon, 0d AS lat, cell, 0d AS extent, 0L AS sites)"
        )
        pairs = self._sites.select(
            *self._by, self._cell("site", 0).alias("cell")
        ).distinct()
        pairs = pairs.select(*self._by, root_cell.alias("a"), root_cell.alias("b"))
        level_maxima = []
        for level in range(1, self._depth + 2):
            distances = self._pair_parts(pairs, level)
            distances = (
                reliable_checkpoint(distances) if level <= self._depth else distances
            )
            level_maxima.append(
                distances.groupBy(*self._by).agg(F.max("distance_m").alias("best"))
            )
            if level > self._depth:
                break
            can_exceed_max = (
                f"coalesce(distance_m, {MAX_GEODESIC_M}d) + a.extent + b.extent >= best"
            )
            pairs = salted_join(
                distances.filter("a.sites + b.sites > 2"), level_maxima[-1], self._by
            ).filter(can_exceed_max)
            pairs = reliable_checkpoint(pairs.select(*self._by, "a", "b"))
            if pairs.isEmpty():
                break
        return (
            union_all(level_maxima)
            .groupBy(*self._by)
            .agg(F.max("best").alias("diameter_m"))
        )

    def _pair_parts(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand each cell pair `a`, `b` into child pairs with their distances. Sites are left unexpanded."""
        children = self._level(level).selectExpr(
            "parent", "struct(site.lon, site.lat, cell, extent, sites) AS part"
        )
        pairs = pairs.withColumn("is_one_cell", F.expr("a.cell = b.cell"))
        for side in "ab":
            expanded = pairs.withColumn("parent", F.col(f"{side}.cell")).join(
                children, "parent", "left"
            )
            pairs = expanded.withColumn(side, F.coalesce("part", side)).drop(
                "parent", "part"
            )
        return with_distances(
            pairs.filter("NOT is_one_cell OR a <= b"), distance_m=("a", "b")
        )

    def _cell(self, site: str, level: int | str) -> Column:
        cell_size = f"({self._top}d / pow({_DIVISIONS}, {level}))"
        return self._cell_at(
            [f"floor({site}.{axis} / {cell_size})" for axis in _AXES], level
        )

    def _cell_at(self, indices: Sequence[str], level: int | str) -> Column:
        return F.expr(f"xxhash64({', '.join([str(level), *self._by, *indices])})")

    @cached_property
    def _divided(self) -> tuple[DataFrame, int]:
        """Build the cell hierarchy, keyed by `parent` and `level`, and return it with its depth.

        The children of a dense cell are smaller cells; the children of a leaf are its sites. Each pass
        processes only the sites still in dense cells. It builds as many levels as a uniform distribution
        would need, or more if so few sites remain that this costs no more than one level over all sites.
        """
        root_sites = self._sites.selectExpr("*", "0 AS level").withColumn(
            "cell", self._cell("site", 0)
        )
        cell_counts = root_sites.groupBy("cell").agg(F.expr("count(*) AS sites"))
        density_aggs = (
            F.expr("max(sites)"),
            F.expr(f"sum(if(sites > {_MAX_SITES_PER_LEAF}, sites, 0))"),
            F.expr("sum(sites)"),
        )
        max_cell_sites, dense_site_count, total_sites = cell_counts.agg(
            *density_aggs
        ).first()
        if not dense_site_count:
            return _as_child_cells(root_sites), 0

        max_depth = math.ceil(math.log(self._top / _MIN_CELL_SIZE_M, _DIVISIONS))
        sites, cell_dfs, depth = self._sites, [], 0
        if dense_site_count < total_sites:
            assigned = reliable_checkpoint(
                salted_join(root_sites, cell_counts, ["cell"])
            )
            cell_dfs.append(
                _as_child_cells(assigned.filter(f"sites <= {_MAX_SITES_PER_LEAF}"))
            )
            sites = assigned.filter(f"sites > {_MAX_SITES_PER_LEAF}").select(
                *sites.columns
            )
        while dense_site_count:
            levels_needed = 1 + math.ceil(
                math.log(max_cell_sites / _MAX_SITES_PER_LEAF, _DIVISIONS**2)
            )
            start_level = depth + 1
            depth = min(
                depth + max(levels_needed, total_sites // dense_site_count), max_depth
            )
            sites_by_level = sites.withColumn(
                "level", F.expr(f"explode(sequence({start_level}, {depth}))")
            )
            sites_by_level = sites_by_level.withColumn(
                "cell", self._cell("site", "level")
            )
            cells = staged(self._summarize(sites_by_level))
            is_leaf = f"sites <= {_MAX_SITES_PER_LEAF} OR level = {max_depth}"
            terminal_cells = cells.selectExpr("*", f"{is_leaf} AS is_leaf").filter(
                f"is_leaf OR level = {depth}"
            )
            max_cell_sites, dense_site_count, _ = (
                terminal_cells.filter("NOT is_leaf").agg(*density_aggs).first()
            )
            assigned = salted_join(
                sites_by_level,
                terminal_cells.filter("sites > 1").select("cell", "is_leaf"),
                ["cell"],
            )
            assigned = reliable_checkpoint(assigned) if dense_site_count else assigned
            cell_dfs += [cells, _as_child_cells(assigned.filter("is_leaf"))]
            sites = assigned.filter("NOT is_leaf").select(*sites.columns)
        return staged(union_all(cell_dfs)), depth

    def _summarize(self, sites_by_level: DataFrame) -> DataFrame:
        """Return each cell that has a dense `parent`, with its bounding `box` and most central `site`."""
        cell_size = f"({self._top}d / pow({_DIVISIONS}, level))"
        center_distance = _norm_sql(f"site.# % {cell_size} - {cell_size} / 2")
        box = ", ".join(
            f"min(site.{axis}) AS low_{axis}, max(site.{axis}) AS high_{axis}"
            for axis in _AXES
        )
        cells = sites_by_level.groupBy(
            "level", self._cell("site", "level - 1").alias("parent"), "cell"
        ).agg(
            F.expr(f"min(struct({center_distance}, site)).site AS site"),
            F.expr(f"struct({box}) AS box"),
            F.expr("count(*) AS sites"),
            F.expr("sum(weight) AS weight"),
        )
        child_cells = cells.withColumn(
            "siblings", F.expr("sum(sites) OVER (PARTITION BY parent)")
        )
        child_cells = child_cells.filter(f"siblings > {_MAX_SITES_PER_LEAF}").drop(
            "siblings"
        )
        return child_cells.withColumn(
            "extent", F.expr(_arc_upper_bound(_furthest_corner_distance("site")))
        )

    def _level(self, level: int) -> DataFrame:
        return self._divided[0].filter(f"level = {level}").drop("level")

    def _query_sites(self, queries: DataFrame | None) -> DataFrame:
        if queries is None:
            return self._sites.selectExpr(*self._by, "site AS query")
        return reliable_checkpoint(
            _sites(_aggregate_by_location(queries, self._by), self._by, "query").drop(
                "weight"
            )
        )

    def _surrounding_cells(self, queries: DataFrame | None) -> DataFrame:
        """Explode each query into one row per root cell in range (at most eight), with the radius as `reach`."""
        frontier = self._query_sites(queries).withColumn(
            "reach", F.lit(self._radius + TOLERANCE_M)
        )
        columns = frontier.columns
        for axis in _AXES:
            min_index, max_index = (
                f"floor((query.{axis} {sign} reach) / {self._top}d)" for sign in "-+"
            )
            frontier = frontier.withColumn(
                f"_{axis}", F.expr(f"explode(sequence({min_index}, {max_index}))")
            )
        return frontier.select(
            *columns, self._cell_at([f"_{axis}" for axis in _AXES], 0).alias("cell")
        )

    def _descend(
        self,
        frontier: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        whole_if: str,
    ) -> DataFrame:
        """Expand each query's cells level by level until only sites and cells matching `whole_if` remain."""
        matches, columns = [], frontier.columns
        for level in range(1, self._depth + 1):
            is_terminal = f"sites = 1 OR ({whole_if}) AS settled"
            children = reliable_checkpoint(
                transform(self._open(frontier, level)).selectExpr(
                    *columns, "site", "weight", is_terminal
                )
            )
            matches.append(children.filter("settled"))
            frontier = children.filter("NOT settled").select(*columns)
            if frontier.isEmpty():
                return self._measure(matches)
        return self._measure([*matches, self._open(frontier, self._depth + 1)])

    def _open(self, frontier: DataFrame, level: int) -> DataFrame:
        """Replace each query's cells with their children that are within the search radius."""
        children = salted_join(
            frontier.withColumnRenamed("cell", "parent"), self._level(level), ["parent"]
        )
        return children.filter(f"{_DISTANCE_TO_BOX} <= reach")

    def _measure(
        self, candidates: Sequence[DataFrame], passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        columns = [
            *self._by,
            "struct(query.lon, query.lat) AS place",
            "struct(site.lon, site.lat) AS found",
            "weight",
        ]
        pairs = union_all(
            df.selectExpr(*columns, *passthrough_cols) for df in candidates
        )
        distances = with_distances(
            with_pushdown_barrier(pairs, "found"), distance_m=("place", "found")
        )
        return (
            distances
            if self._radius is None
            else distances.filter(f"distance_m <= {self._radius}d")
        )


def distance_join(
    left: DataFrame, right: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join rows whose `geom` points are at most `radius_m` apart, returning structs `a`, `b` and `distance_m`.

    Both inputs are scanned several times, so they should be materialized or checkpointed.
    """
    return _join_rows_by_location(
        SiteGrid(right, radius_m, by).within(left), left, right, by
    )


def distance_self_join(
    df: DataFrame, id_col: str, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Self-join version of `distance_join`. Each pair appears once, with the smaller `id_col` as `a`."""
    site_pairs = (
        SiteGrid(df, radius_m, by)
        .within()
        .filter("place < found OR place = found AND weight > 1")
    )
    is_ordered, is_reversed = (f"a.{id_col} {op} b.{id_col}" for op in "<>")
    locations_differ = "a.geom.lon != b.geom.lon OR a.geom.lat != b.geom.lat"
    pairs = _join_rows_by_location(site_pairs, df, df, by).filter(
        f"{is_ordered} OR {is_reversed} AND ({locations_differ})"
    )
    return pairs.withColumns(
        {"a": F.expr(f"if({is_ordered}, a, b)"), "b": F.expr(f"if({is_ordered}, b, a)")}
    )


def _join_rows_by_location(
    site_pairs: DataFrame, left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    keyed_left = with_location_key(left).select(
        *by, "place", F.struct(*left.columns).alias("a")
    )
    keyed_right = with_location_key(right, "found").select(
        *by, "found", F.struct(*right.columns).alias("b")
    )
    with_left = reliable_checkpoint(
        salted_block_join(reliable_checkpoint(site_pairs), keyed_left, [*by, "place"])
    )
    return salted_block_join(with_left, keyed_right, [*by, "found"]).select(
        *by, "a", "b", "distance_m"
    )

"""Entity resolution: identify the records that refer to the same physical well.

A mention is one record or document, with a unique `source` and `record_id`, its well identifiers in
`numbers`, a valid point `geom` or null, and its normalized `county`, `lease`, `operator` and
`well_number`. Blocking limits each mention to a few comparisons: the representative mention of each
of its identifiers and, if no identifier is conclusive, nearby or identically described candidates
with the same `well_number`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellfix.functions.geodesy import is_within_distance
from wellfix.functions.text import fuzzy_match_score, exact_match_score
from wellfix.operators.components import with_component, with_component_aggregates
from wellfix.operators.neighbors import SiteGrid, with_location_key
from wellfix.operators.skew import HotKeys, salted_join
from wellfix.scratch import reliable_checkpoint

_DESCRIPTION_COLUMNS = ["county", "lease", "operator", "well_number"]
_PROFILE_STRUCT = f"struct(geom, {', '.join(_DESCRIPTION_COLUMNS)})"
_SAME_PLACE_M, _SAME_AREA_M = 250, 2000

# (match weight, mismatch penalty) per field. Wells on the same pad share location, lease and operator,
# so a different `well_number` must outweigh all three. A shared identifier outweighs any single
# mismatch, but not a mismatch on both location and lease.
_MATCH_WEIGHTS = {
    "place": (2, 2),
    "well_number": (2, 6),
    "lease": (2, 4),
    "operator": (1, 1),
}
_SHARED_NUMBER_SCORE = 6
_MIN_MATCH_SCORE = 5


def _match_score(a: str, b: str) -> Column:
    """Score how strongly two profiles match, ignoring the identifiers in `numbers`."""
    same_place, same_area = (
        is_within_distance(f"{a}.geom", f"{b}.geom", metres)
        for metres in (_SAME_PLACE_M, _SAME_AREA_M)
    )
    scores = {
        "place": F.when(same_place, 1).when(~same_area, -1).otherwise(0),
        "well_number": exact_match_score(f"{a}.well_number", f"{b}.well_number"),
        "lease": fuzzy_match_score(f"{a}.lease", f"{b}.lease"),
        "operator": fuzzy_match_score(f"{a}.operator", f"{b}.operator"),
    }
    return sum(
        F.least(weight * scores[field], penalty * scores[field])
        for field, (weight, penalty) in _MATCH_WEIGHTS.items()
    )


def _representative_mentions(identifiers: DataFrame) -> DataFrame:
    """Return each `number` with its count of `sources` and its representative mention as `typical`.

    The representative is the most complete mention with the lease and `well_number` that most sources report.
    """
    completeness = " + ".join(
        f"int(profile.{field} IS NOT NULL)" for field in ["geom", *_DESCRIPTION_COLUMNS]
    )
    variants = identifiers.groupBy(
        "number", "profile.lease", "profile.well_number"
    ).agg(
        F.expr("collect_set(source) AS sources"),
        F.expr(f"max(struct({completeness}, mention, profile)) AS fullest"),
    )
    return variants.groupBy("number").agg(
        F.expr("max(struct(size(sources), fullest)).fullest AS typical"),
        F.expr(
            "size(array_distinct(flatten(collect_set(sort_array(sources))))) AS sources"
        ),
    )


def _confirmed_identifier_matches(mentions: DataFrame) -> DataFrame:
    """Return `mention`, `number` and its count of `sources` where the mention matches the number's representative."""
    identifiers = mentions.selectExpr(
        "mention",
        "source",
        "explode(numbers) AS number",
        f"{_PROFILE_STRUCT} AS profile",
    )
    hot_keys = HotKeys.find(identifiers, ["number"])
    # Most identifiers have too few rows to benefit from partial aggregation, so one shuffle serves both groupings.
    representatives = _representative_mentions(
        identifiers.filter(~hot_keys.is_hot()).repartition("number")
    ).union(_representative_mentions(identifiers.filter(hot_keys.is_hot())))
    is_match = (
        _SHARED_NUMBER_SCORE + _match_score("profile", "typical.profile")
        >= _MIN_MATCH_SCORE
    )
    return (
        salted_join(identifiers, representatives, ["number"], hot=hot_keys)
        .filter(is_match)
        .select("mention", "number", "sources")
    )


def _find_match_candidates(clustered: DataFrame) -> DataFrame:
    """Pair each unconfirmed mention with candidate matches, as `other`, found by location or description."""
    other = F.expr(f"struct(sources, home, {_PROFILE_STRUCT} AS profile) AS other")
    confirmed = clustered.filter("sources > 1")
    unconfirmed = clustered.filter("sources <= 1")

    is_searchable = "geom IS NOT NULL AND well_number IS NOT NULL"
    targets = confirmed.filter(is_searchable)
    queries = unconfirmed.filter(is_searchable)
    nearest = reliable_checkpoint(
        SiteGrid(targets, _SAME_AREA_M, by=["well_number"]).nearest(queries, 1)
    )
    best = F.expr("max(struct(sources, home, geom, county, lease, operator)) AS best")
    best_per_site = (
        with_location_key(targets, "found").groupBy("well_number", "found").agg(best)
    )
    best_per_site = best_per_site.select("well_number", "found", "best.*").select(
        "well_number", "found", other
    )
    neighbors = salted_join(nearest, best_per_site, ["well_number", "found"]).select(
        "well_number", "place", "other"
    )
    by_location = salted_join(
        with_location_key(queries), neighbors, ["well_number", "place"]
    ).withColumn("matched_by", F.lit("place"))

    # A description identifies a well only if it matches at most one confirmed well.
    descriptions = (
        clustered.dropna(subset=_DESCRIPTION_COLUMNS)
        .groupBy(*_DESCRIPTION_COLUMNS)
        .agg(
            F.expr("max(struct(sources, home, geom)) AS best"),
            F.expr(
                "min(if(sources > 1, home, NULL)) <=> max(if(sources > 1, home, NULL)) AS is_unique"
            ),
        )
    )
    descriptions = (
        descriptions.filter("is_unique")
        .select(*_DESCRIPTION_COLUMNS, "best.*")
        .select(*_DESCRIPTION_COLUMNS, other)
    )
    by_description = salted_join(unconfirmed, descriptions, _DESCRIPTION_COLUMNS)
    return by_location.unionByName(
        by_description.withColumn("matched_by", F.lit("description")),
        allowMissingColumns=True,
    )


def resolve_entities(mentions: DataFrame) -> DataFrame:
    """Add each mention's `well_id`, the well's count of `mentions`, and the match method `matched_by`.

    `matched_by` is `identifier`, `place`, `description` or, for an unmatched mention, `none`. `well_id`
    is the well's identifier with the most sources, falling back to a mention's `<source>:<record_id>`.
    """
    mentions = reliable_checkpoint(
        mentions.withColumn("mention", F.concat_ws(":", "source", "record_id"))
    )
    identifier_matches = (
        _confirmed_identifier_matches(mentions)
        .groupBy("mention")
        .agg(
            F.expr("max(struct(sources, number)) AS best"),
            F.expr("collect_list(number) AS upheld"),
        )
    )
    clustered = reliable_checkpoint(
        mentions.join(identifier_matches, "mention", "left").selectExpr(
            *mentions.columns,
            "upheld",
            "coalesce(best.number, mention) AS home",
            "coalesce(best.sources, 0) AS sources",
        )
    )

    candidates = (
        _find_match_candidates(clustered)
        .filter("other.home != home")
        .withColumn("profile", F.expr(_PROFILE_STRUCT))
    )
    matches = reliable_checkpoint(
        candidates.withColumn("evidence", _match_score("profile", "other.profile"))
        .filter(f"evidence >= {_MIN_MATCH_SCORE}")
        .groupBy("mention", "home")
        .agg(
            F.expr(
                "max(struct(other.sources > 1, evidence, matched_by, other.home)) AS match"
            )
        )
    )
    alias_edges = clustered.selectExpr("home AS a", "explode(upheld) AS b").filter(
        "a != b"
    )
    edges = alias_edges.union(matches.select("home", "match.home"))

    # Build wells from the `home` clusters, so mentions are shuffled only once more, with just the columns that are read.
    clusters = clustered.groupBy("home").agg(
        F.expr("max(sources) AS sources"), F.expr("count(*) AS housed")
    )
    wells = with_component_aggregates(
        with_component(clusters, "home", edges),
        "min(struct(-sources, home)).home AS well_id",
        "sum(housed) AS mentions",
    )
    unconfirmed = clustered.filter("sources <= 1").join(
        matches.drop("home"), "mention", "left"
    )
    members = clustered.filter("sources > 1").unionByName(
        unconfirmed, allowMissingColumns=True
    )
    hot_keys = HotKeys.find(clustered, ["home"])
    resolved = salted_join(
        members, wells.select("home", "well_id", "mentions"), ["home"], hot=hot_keys
    )
    matched_by = "coalesce(match.matched_by, if(upheld IS NULL, 'none', 'identifier')) AS matched_by"
    return resolved.selectExpr(
        *mentions.drop("mention").columns, "well_id", "mentions", matched_by
    )

"""Entity resolution jobs for well identifiers, operator names and well records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.functions.identifiers import (
    is_valid_api_number,
    normalize_well_number,
    repaired_number,
)
from wellfix.functions.names import normalize_company_name, lease_name
from wellfix.functions.points import is_valid_location, make_point
from wellfix.functions.text import is_full_match, collapse_spaces, tidy
from wellfix.operators.compare import side_by_side
from wellfix.operators.components import (
    connected_components,
    with_component,
    with_component_aggregates,
)
from wellfix.operators.documents import clean_documents
from wellfix.operators.entities import resolve_entities
from wellfix.operators.skew import salted_join
from wellfix.plans.inputs import read_silver
from wellfix.scratch import reliable_checkpoint
from wellfix.sources.dataset import read_table
from wellfix.vendors import SP, VENDORS


def identifier_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group API numbers that refer to the same well, using connected components over SP's renumberings."""
    headers = read_table(spark, data_dir, SP.header_table).filter(
        is_full_match(SP.long_id, "[0-9]{14}")
    )
    id_pairs = headers.selectExpr(f"left({SP.long_id}, 10) AS a", f"{SP.short_id} AS b")
    edges = (
        id_pairs.filter(is_valid_api_number("a") & is_valid_api_number("b"))
        .filter("a != b")
        .distinct()
    )
    groups = with_component_aggregates(
        connected_components(edges), "min(node) AS group_id", "count(*) AS group_size"
    )
    return groups.selectExpr("node AS uwi_10", "group_id", "group_size")


def operator_alias_groups(
    spark: SparkSession, data_dir: str, *, min_shared_wells: int = 3
) -> DataFrame:
    """Group operator name variants, linking names that co-occur on at least half of either name's wells."""
    wells = side_by_side(
        read_silver(spark, data_dir).filter("uwi_10 IS NOT NULL"), "operator"
    )
    name_variants = F.array_distinct(
        F.array_compact(F.array(*(tidy(f"{v.name}.operator") for v in VENDORS)))
    )
    # A well has at most one name per vendor. Pairing a name with itself gives that name's well count.
    exploded = wells.select(name_variants.alias("names")).selectExpr(
        "names", "explode(names) AS a"
    )
    pair_counts = reliable_checkpoint(
        exploded.selectExpr("a", "explode(names) AS b").groupBy("a", "b").count()
    )
    name_counts = pair_counts.filter("a = b").selectExpr(
        "a AS operator", "count AS wells"
    )

    # Every pair appears in both orders, so checking `a` alone covers whichever name has fewer wells.
    frequent_pairs = pair_counts.filter(f"a != b AND count >= {min_shared_wells:d}")
    edges = salted_join(frequent_pairs, name_counts.toDF("a", "wells"), ["a"]).filter(
        "2 * count >= wells"
    )
    groups = with_component_aggregates(
        with_component(name_counts, "operator", edges),
        "min(struct(-wells, operator)).operator AS canonical_name",
        "count(*) AS group_size",
    )
    return groups.select("operator", "wells", "canonical_name", "group_size")


def _to_mentions(records: DataFrame, *id_columns: str) -> DataFrame:
    api_numbers = F.array_distinct(
        F.array_compact(F.array(*map(repaired_number, id_columns)))
    )
    return records.select(
        "source",
        "record_id",
        F.col(id_columns[0]).alias("reported_id"),
        api_numbers.alias("numbers"),
        F.when(is_valid_location("geom"), F.col("geom")).alias("geom"),
        collapse_spaces("county").alias("county"),
        lease_name("well_name", "well_number").alias("lease"),
        normalize_company_name("operator").alias("operator"),
        normalize_well_number("well_number").alias("well_number"),
    )


def resolve_well_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every vendor record and repository document to one physical well.

    A record keeps its API number unless its location and names conflict with the other records
    with that number. Renumbered wells are merged. A record whose API number no other source
    confirms is matched on its location and descriptive attributes.
    """
    silver = read_silver(spark, data_dir).withColumnRenamed("vendor", "source")
    documents = clean_documents(read_table(spark, data_dir, "well_docs")).withColumns(
        {
            "source": F.lit("DOC"),
            "record_id": F.col("doc_id"),
            "geom": make_point("surface_lon", "surface_lat"),
            "well_name": F.expr("coalesce(nullif(trim(leasename), ''), wellname)"),
            "well_number": F.col("well_label"),
        }
    )
    sp_long_id = F.expr(f"CASE WHEN source = '{SP.code}' THEN uwi_14 END")
    vendor_mentions = _to_mentions(
        silver.withColumn("own_id", sp_long_id), "uwi_10", "own_id"
    ).distinct()
    resolved = resolve_entities(vendor_mentions.union(_to_mentions(documents, "uwi")))
    return resolved.select(
        "source", "record_id", "reported_id", "well_id", "matched_by", "mentions"
    )

"""Land, read and parse JSON Lines exports of well documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfix.operators.documents import HAS_KEY, clean_documents, with_surrogate_key
from wellfix.sources import files
from wellfix.sources.dataset import DOCUMENT_SCHEMA, SCHEMAS
from wellfix.sources.json_text import is_json_object, with_json_object
from wellfix.sources.warehouse import Warehouse

LINE_SCHEMA = SCHEMAS["well_json_lines"]
# Spark's default format truncates to milliseconds, but arrival times are needed in full to order versions.
LINE_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the exports landing folder with `lines` as JSON files, and read them back.

    Each line is wrapped in an object with lineage metadata, so malformed lines can be traced and repaired.
    """
    path = warehouse.folder("landing", "well_exports")
    lines.write.options(**LINE_FORMAT_OPTIONS).json(path, mode="overwrite")
    return lines.sparkSession.read.options(**LINE_FORMAT_OPTIONS).json(
        path, LINE_SCHEMA
    )


def read_documents(
    spark: SparkSession, path: str, schema: str | None = DOCUMENT_SCHEMA
) -> DataFrame:
    """Read nested documents from a folder of raw exports. The schema is inferred if `schema` is None."""
    return spark.read.json(path, schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the `file_name` and `json_text` of every non-empty line in a folder of raw exports."""
    with files.use_listing_settings(spark):
        lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.filter("value != ''").select(
        files.file_name_from_uri("_metadata.file_name"),
        F.col("value").alias("json_text"),
    )


def with_document(lines: DataFrame) -> DataFrame:
    """Add the nested `document` column, which is null if the line is not a JSON object."""
    return with_json_object(
        lines, "document", "json_text", f"struct<{DOCUMENT_SCHEMA}>"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into cleaned documents. Only rejected lines have a `reason` and retain their `json_text`."""
    documents = with_document(lines).selectExpr(
        *lines.columns, "document IS NULL AS broken", "document.*"
    )
    reason = F.expr(
        f"CASE WHEN broken THEN 'unreadable' WHEN NOT ({HAS_KEY}) THEN 'missing_key' END"
    )
    rejected_text = F.when(reason.isNotNull(), F.col("json_text"))
    return (
        clean_documents(documents)
        .withColumns({"reason": reason, "json_text": rejected_text})
        .drop("broken")
    )


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid documents from `parse_lines`, with the surrogate key `id` added."""
    return with_surrogate_key(
        parsed.filter("reason IS NULL").drop("reason", "json_text")
    )


def select_rejected(
    parsed: DataFrame,
    origin_cols: Sequence[str] = ("line_id", "file_name", "landed_at"),
) -> DataFrame:
    """Return the lines `parse_lines` rejected, as `missing_key`, `not_a_json_object` or `field_nested_too_deeply`."""
    reason = (
        F.when(F.col("reason") != "unreadable", F.col("reason"))
        .when(is_json_object("json_text"), "field_nested_too_deeply")
        .otherwise("not_a_json_object")
    )
    return parsed.filter("reason IS NOT NULL").select(
        *origin_cols, "json_text", reason.alias("reason")
    )

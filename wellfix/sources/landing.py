"""Read and write landing CSV files with headers, in one folder per county and vendor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wellfix.functions.text import safe_folder_name
from wellfix.operators.skew import repartition_with_salt
from wellfix.sources import files
from wellfix.sources.warehouse import Warehouse
from wellfix.vendors import Vendor

# Spark's defaults would escape quotes with backslashes, drop NULs, trim values and rewrite line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_FILE = 1_000_000


def landing_name(county_col: str, vendor: Vendor) -> Column:
    """The name of a row's landing, such as `tarnovale_well_header_occ`."""
    return F.expr(
        f"concat(coalesce(lower(nullif(trim({county_col}), '')), 'unknown'), '_{vendor.layer_table}')"
    )


def write_landings(df: DataFrame, warehouse: Warehouse, *path_parts: str) -> DataFrame:
    """Overwrite the landings in a warehouse folder with `df`, partitioned by `_landing`, and read them back.

    Strings round-trip unchanged, except that empty strings are read back as null.
    """
    path = warehouse.folder(*path_parts)
    partitioned_df = repartition_with_salt(df, ["_landing"]).withColumn(
        "_landing", safe_folder_name("_landing")
    )
    writer = partitioned_df.write.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    writer.partitionBy("_landing").csv(path, mode="overwrite", quoteAll=True)
    return read_landings(df.sparkSession, path, df.drop("_landing").schema)


def replace_landing(
    df: DataFrame, warehouse: Warehouse, county: str, vendor: Vendor
) -> DataFrame:
    """Overwrite the landing for one county and vendor with `df`, and read it back. Other landings are unaffected."""
    county_df = warehouse.spark.range(1).select(F.lit(county).alias("county"))
    (name,) = (
        county_df.select(landing_name("county", vendor).alias("name"))
        .select(safe_folder_name("name"))
        .first()
    )
    path = f"{warehouse.folder('landing', vendor.name)}/_landing={name}"
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, mode="overwrite", quoteAll=True
    )
    return read_landings(df.sparkSession, path, df.schema)


def read_landings(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all landing files under `path` with the given schema."""
    with files.use_listing_settings(spark):
        reader = spark.read.options(**_CSV_OPTIONS, maxColumns=len(schema) + 1)
        return reader.csv(path, schema, multiLine=True, recursiveFileLookup=True)


def read_with_inferred_types(
    spark: SparkSession, path: str, id_cols: Sequence[str]
) -> DataFrame:
    """Read landings with a schema inferred from all rows. `id_cols` stay strings to preserve leading zeros."""
    with files.use_listing_settings(spark):
        inferred_df = spark.read.options(**_CSV_OPTIONS).csv(
            path, inferSchema=True, multiLine=True, recursiveFileLookup=True
        )
    fields = [
        StructField(f.name, StringType()) if f.name in id_cols else f
        for f in inferred_df.schema
    ]
    return read_landings(spark, path, StructType(fields))

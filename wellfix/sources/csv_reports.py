"""Land and parse delivered CSV reports, where each file has its own header.

Spark's CSV source applies one schema to all files and silently misaligns values when a file has a
different column order. Reports are small and may contain quoted line breaks, so each one is read
whole and parsed with regular expressions, which keeps its values aligned with its own header.

A delivery is a row of `file_id`, `file_name`, `landed_at` and `csv_text`.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wellfix.operators.shaping import with_pushdown_barrier
from wellfix.session import shuffle_partitions
from wellfix.sources import files
from wellfix.sources.warehouse import Warehouse

ARRIVAL_ORDER = ["landed_at", "file_id"]
DELIVERY_COLUMNS = ["file_id", "file_name", "landed_at"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def _split_fields(record_col: str) -> str:
    """Return SQL that splits a record into field values. Most records have no quotes and use a plain split."""
    inner = f"""regexp_extract(field, r'\\A"({_QUOTED_CONTENT_PATTERN})', 1)"""
    trailing = f"""regexp_replace(field, r'\\A"{_QUOTED_CONTENT_PATTERN}"?', '')"""
    unquoted = f"""if(startswith(field, '"'), concat(replace({inner}, repeat('"', 2), '"'), {trailing}), field)"""
    quote_aware_split = f"transform(regexp_extract_all(concat(',', {record_col}), r',({_FIELD_PATTERN})', 1), field -> {unquoted})"
    return f"""if(contains({record_col}, '"'), {quote_aware_split}, split({record_col}, ','))"""


def with_header(deliveries: DataFrame) -> DataFrame:
    """Add a `names` column with the fields of the file's header row, or null for an empty file."""
    header_df = deliveries.withColumn(
        "_first",
        F.expr(f"nullif(regexp_extract(csv_text, r'{_RECORD_PATTERN}', 1), '')"),
    )
    return with_pushdown_barrier(
        header_df.withColumn("names", F.expr(_split_fields("_first"))).drop("_first"),
        "names",
    )


def parse_all_records(deliveries: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per record, with `record_text`, `is_header` and the field `values`."""
    keep_cols = [name for name in deliveries.columns if name != "csv_text"]
    explode_sql = f"posexplode(regexp_extract_all(csv_text, r'{_RECORD_PATTERN}', 1)) AS (_number, record_text)"
    return deliveries.selectExpr(*keep_cols, explode_sql).selectExpr(
        *keep_cols,
        "record_text",
        "_number = 0 AS is_header",
        f"{_split_fields('record_text')} AS values",
    )


def parse_data_records(deliveries: DataFrame) -> DataFrame:
    """Parse each file's records, excluding the header row."""
    return parse_all_records(deliveries).filter("NOT is_header").drop("is_header")


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the `file_id` of the earliest delivery for each `file_name`."""
    return deliveries.groupBy("file_name").agg(
        F.min_by("file_id", F.struct(*ARRIVAL_ORDER)).alias("file_id")
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain folder of CSV files as deliveries, using each file's modification time as `landed_at`."""
    with files.use_listing_settings(spark):
        raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return raw_df.select(
        F.expr(
            "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS file_id"
        ),
        files.file_name_from_uri("_metadata.file_name"),
        F.expr(
            "convert_timezone('UTC', _metadata.file_modification_time) AS landed_at"
        ),
        F.col("value").alias("csv_text"),
    )


class DeliveryFolder:
    """A landing folder with one subfolder per file drop, whose files are deduplicated by content.

    A separate manifest records each delivery's name, arrival time, header and the content hash that
    identifies its file. This allows repeated file names, keeps senders from controlling paths, and lets
    a load select files without opening them. A drop has one `shelf` partition per write task.
    """

    _MANIFEST = "file_id bigint, file_name string, landed_at timestamp_ntz, names array<string>, content_id string"

    def __init__(self, warehouse: Warehouse, *path_parts: str):
        self.spark = warehouse.spark
        self._files = warehouse.folder(*path_parts, "files")
        self._manifest = warehouse.folder(*path_parts, "manifest")

    def land(self, deliveries: DataFrame, drop_name: str) -> None:
        """Write the deliveries to the named drop, overwriting its contents."""
        hashed_df = deliveries.withColumn("content_id", _content_id(F.lit(drop_name)))
        manifest_df = with_header(hashed_df).select(
            *DELIVERY_COLUMNS, "names", "content_id"
        )
        manifest_df.write.parquet(f"{self._manifest}/{drop_name}", "overwrite")
        deduped_df = hashed_df.repartition(
            shuffle_partitions(self.spark), "content_id"
        ).dropDuplicates(["content_id"])
        writer = deduped_df.select(
            F.spark_partition_id().alias("shelf"), "csv_text"
        ).write.mode("overwrite")
        writer = writer.options(
            partitionOverwriteMode="static", maxRecordsPerFile=1, compression="none"
        )
        writer.partitionBy("shelf").text(f"{self._files}/{drop_name}")

    def drops(self) -> list[str]:
        """Return the names of the drops that have a `_SUCCESS` marker."""
        names = files.list_folder(self.spark, self._files)
        return [
            name
            for name in names
            if files.exists(self.spark, f"{self._files}/{name}/_SUCCESS")
        ]

    def listing(self, *drop_names: str) -> DataFrame:
        """Read the manifests of the given drops: deliveries with `names` and `content_id` instead of `csv_text`."""
        return self.spark.read.schema(self._MANIFEST).parquet(
            *(f"{self._manifest}/{name}" for name in drop_names)
        )

    def contents(self, drop_name: str) -> DataFrame:
        """Read the `content_id` and `csv_text` of a drop's files, using a separate session."""
        session = files.small_files_session(self.spark)
        with files.use_listing_settings(session):
            return _read_contents(session.read, f"{self._files}/{drop_name}")

    def read(self, drop_name: str) -> DataFrame:
        """Read the deliveries in a drop."""
        return (
            self.listing(drop_name)
            .join(self.contents(drop_name), "content_id")
            .select(*DELIVERY_COLUMNS, "csv_text")
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream the `contents` of all drops as they arrive, using a separate session."""
        files.make_folder(self.spark, self._files)
        reader = files.listing_session(self.spark).readStream
        return _read_contents(
            reader.options(**files.ANY_FILE_AGE_OPTIONS, **options), self._files
        )

    def listing_of(self, contents: DataFrame) -> DataFrame:
        """Return the manifest entries for `contents`, deduplicated in case an interrupted landing was retried."""
        manifest_df = self.listing(*files.list_folder(self.spark, self._manifest))
        return manifest_df.join(contents, "content_id", "semi").dropDuplicates(
            ["file_id"]
        )


def _content_id(drop_name: Column) -> Column:
    return F.concat_ws("/", drop_name, F.sha2("csv_text", 256))


def _read_contents(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    # Spark's whole-text reader copies the Hadoop configuration for each file, which costs more than reading a report.
    binary_df = reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    # Strip the trailing newline that the text writer appends to every file.
    text_df = binary_df.selectExpr(
        "split_part(path, '/', -3) AS drop",
        "string(substring(content, 1, length(content) - 1)) AS csv_text",
    )
    return text_df.select(_content_id(F.col("drop")).alias("content_id"), "csv_text")

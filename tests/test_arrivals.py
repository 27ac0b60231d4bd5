"""Tests for the cluster overhead of streaming from a folder with many files. All reports are synthetic."""

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan, write_tables
from tests.test_feeds import NOON, make_feed_files
from wellfix.plans.ingest import bronze_sp_load
from wellfix.sources.dataset import SCHEMAS
from wellfix.streaming.loads import ReportIngestionJob, incremental_csv_load


def test_large_batch_does_not_launch_one_task_per_file(spark, warehouse):
    job = ReportIngestionJob(warehouse)
    feed_files = make_feed_files(*(f"API\n{i}" for i in range(120)))
    job.folder.land(spark.createDataFrame(feed_files, SCHEMAS["sp_files"]), "first")
    query = job.start(job.folder.stream(), availableNow=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 60
    assert job.loader.ledger.read().count() == 120


def test_small_files_share_a_partition_unless_open_cost_is_configured(
    spark, warehouse, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    folder = ReportIngestionJob(warehouse).folder
    feed_files = make_feed_files(*(f"API\n{i}" for i in range(40)))
    folder.land(spark.createDataFrame(feed_files, SCHEMAS["sp_files"]), "first")
    files_per_partition = []

    def record_partition_sizes(batch_df, batch_id=None):
        files_per_partition.append(batch_df.rdd.glom().map(len).collect())

    record_partition_sizes(folder.contents("first"))
    writer = (
        folder.stream()
        .writeStream.foreachBatch(record_partition_sizes)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=warehouse.folder("checkpoints")).awaitTermination()
    configure({"spark.sql.files.openCostInBytes": "1m"})
    record_partition_sizes(folder.contents("first"))
    assert files_per_partition == [[40], [40], [8] * 5]


def test_load_handles_null_duplicate_and_empty_files(spark, tmp_path):
    csv_with_coordinates = "API,Latitude,Longitude\n007,1,2\n"
    feed_files = [
        (1, "twice.csv", csv_with_coordinates),
        (1, "twice.csv", csv_with_coordinates),
        (2, "twice.csv", "API\nlater"),
        (3, "same_text.csv", csv_with_coordinates),
        (4, None, "API\nnameless"),
        (5, "null.csv", None),
        (6, "empty.csv", ""),
        (7, "header.csv", "API\r\n"),
        (None, "no_id.csv", "API\nwithout id"),
    ]
    rows = [
        {"file_id": file_id, "file_name": name, "landed_at": NOON, "csv_text": text}
        for file_id, name, text in feed_files
    ]
    data_dir = write_tables(tmp_path, sp_files=rows)
    expected_bronze_rows = [
        ("twice.csv", "007"),
        ("twice.csv", "007"),
        ("same_text.csv", "007"),
        (None, "nameless"),
    ]
    assert_rows_equal(
        bronze_sp_load(spark, data_dir).select("file_name", "api"), expected_bronze_rows
    )
    expected_load_summary = [
        ("twice.csv", 1, 1, 1, 1),
        ("same_text.csv", 3, 1, 1, 0),
        (None, 4, 0, 0, 0),
        ("empty.csv", 6, 0, 0, 0),
        ("header.csv", 7, 0, 0, 0),
        ("no_id.csv", None, 0, 0, 1),
    ]
    assert_rows_equal(
        incremental_csv_load(spark, data_dir, waves=1), expected_load_summary
    )


def test_reports_are_read_as_raw_bytes_when_output_compression_is_enabled(
    spark, warehouse, configure
):
    configure({"mapreduce.output.fileoutputformat.compress": "true"})
    folder = ReportIngestionJob(warehouse).folder
    files_df = spark.createDataFrame(
        make_feed_files("", "\n", "\ufeffAPI\r", "API\n\0é🛢"), SCHEMAS["sp_files"]
    )
    folder.land(files_df, "first")
    assert_rows_equal(folder.read("first"), files_df.collect())
    assert "FileScan binaryFile" in get_executed_plan(folder.contents("first"))


def test_report_with_truncated_utf8_character_round_trips(spark, warehouse):
    # The synthetic malformed text ends with the first byte of a two-byte UTF-8 character.
    folder = ReportIngestionJob(warehouse).folder
    valid_df = spark.createDataFrame(make_feed_files("API\n1"), SCHEMAS["sp_files"])
    folder.land(
        valid_df.withColumn("csv_text", F.expr("concat(csv_text, string(X'C3'))")),
        "first",
    )
    assert_rows_equal(
        folder.read("first").selectExpr("binary(csv_text)"), [(b"API\n1\xc3",)]
    )

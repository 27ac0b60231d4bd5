"""Tests for reading and landing the raw feeds. All malformed CSV and JSON here is synthetic."""

import csv
import io
import json
import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, get_executed_plan, write_tables
from wellfix.operators.documents import flatten
from wellfix.plans import documents, folders, ingest, quality, steps
from wellfix.sources.bronze import ReportLoader
from wellfix.sources.csv_reports import (
    DeliveryFolder,
    parse_all_records,
    read_csv_folder,
)
from wellfix.sources.dataset import SCHEMAS
from wellfix.sources.exports import read_documents
from wellfix.sources.json_text import parse_feed_records, with_json_object
from wellfix.sources.landing import read_with_inferred_types, write_landings
from wellfix.sources.records import (
    resolve_column_names,
    field_name,
    collect_field_names,
)

NOON = datetime(2024, 1, 1, 12)


def random_texts(alphabet, count, length_limit):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def make_feed_files(*texts):
    return [
        {"file_id": i, "file_name": f"{i}.csv", "landed_at": NOON, "csv_text": text}
        for i, text in enumerate(texts)
    ]


def test_csv_parsing_matches_python_csv_reader(spark):
    texts = random_texts(
        ["a", "é", " ", "\\", ",", ",", '"', '"', '""', "\n", "\r\n"], 3000, 14
    )
    texts += [
        '"' + 'long ""value"",\n' * 30_000 + '",b',
        ",".join("x" * 20_000) + '\n"y"',
    ]
    records = parse_all_records(
        spark.createDataFrame(enumerate(texts), "file_id long, csv_text string")
    ).collect()
    expected = [
        (i, row)
        for i, text in enumerate(texts[:-2])
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    expected += [
        (3000, ['long "value",\n' * 30_000, "b"]),
        (3001, ["x"] * 20_000),
        (3001, ["y"]),
    ]
    assert [(record.file_id, record["values"]) for record in records] == expected


def test_arbitrary_text_round_trips_through_landing_zone(spark, warehouse):
    texts = random_texts(
        [*"a0 ,'\"\\\n\r\t#é\0\ufeff\u2028🛢", "\r\n", '""', "null"], 3000, 7
    )
    counties = ["a", "../../out", "é/..", "x" * 400]
    rows = [(text, i, text[::-1], counties[i % 4]) for i, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, '`a, "b".` string, id long, `two\nlines` string, _landing string'
    )
    landed_df = write_landings(df, warehouse, "landing")
    assert_rows_equal(
        landed_df, [(first or None, i, last or None) for first, i, last, _ in rows]
    )
    root = Path(warehouse.root.removeprefix("file:"))
    assert {path.parent.parent for path in root.rglob("*.csv")} == {root / "landing"}


def test_schema_inference_keeps_identifiers_as_strings(spark, tmp_path):
    Path(tmp_path, "wells.csv").write_text(
        'API,Lease Name,Depth\n0507300001,"a ""b""",12.5\n'
    )
    assert_rows_equal(
        read_with_inferred_types(spark, str(tmp_path), ["API"]),
        [("0507300001", 'a "b"', 12.5)],
    )


def test_reads_export_folder_with_declared_or_inferred_schema(spark, tmp_path):
    Path(tmp_path, "a_well.json").write_text(
        '{"repo_id": "main", "locat": {"lat": 36.5}, "new": {"depth": 1}}\n'
    )
    assert len(flatten(read_documents(spark, str(tmp_path))).columns) == 51
    inferred_df = flatten(read_documents(spark, str(tmp_path), schema=None))
    assert inferred_df.first().asDict() == {
        "repo_id": "main",
        "surface_lat": 36.5,
        "depth": 1,
    }


def test_deliveries_are_landed_byte_for_byte(spark, warehouse):
    files_df = spark.createDataFrame(
        make_feed_files("", "\ufeffa\r", 'a\n"open\n', "é\r\n\r\n"), SCHEMAS["sp_files"]
    )
    folder = DeliveryFolder(warehouse, "landing")
    folder.land(files_df, "first")
    assert_rows_equal(folder.read("first"), files_df.collect())


def test_json_parsing_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": 1}\r\n', '{"a": 1, "a": 2}', '{"a": "x", "b": {"c": [1]}}']
    truncated = [
        '{"a": 1',
        '{"a": {"b": 1}',
        '{"a": "x", "b": {"c": [1',
        '{"a": 1, "b": "',
        '{"b": {"c": tru}}',
    ]
    nonstandard = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
        '{"z": "\t"}',
        '{"z": "\\x"}',
    ]
    not_single_object = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{}],"end":0}',
        "[{}]",
        "null",
        "1",
        '""',
        "",
        None,
    ]
    lines_df = spark.createDataFrame(
        zip(valid + truncated + nonstandard + not_single_object), "text string"
    )
    for schema in ("map<string, string>", "struct<a double, b struct<c double>>"):
        parsed_df = with_json_object(lines_df, "parsed", "text", schema).filter(
            "parsed IS NOT NULL"
        )
        assert [row.text for row in parsed_df.collect()] == valid


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    document = {
        "bhloc": "none",
        "locat": {"lat": "36.5", "x": [1], "y": {"a": 1}, "lon": -97},
        "zdata": {"wtrdepth": "NaN", "td": True, "cumoil": 5},
        "uwi": {"wsn": "7", "uwi": ""},
        "repo_id": "main",
    }
    line = {
        "line_id": 1,
        "file_name": "a",
        "landed_at": NOON,
        "json_text": json.dumps(document),
    }
    (row,) = (
        documents.load_nested_records(
            spark, write_tables(tmp_path, well_json_lines=[line])
        )
        .drop("id")
        .collect()
    )
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "repo_id": "main",
        "uwi": "",
        "surface_lon": -97.0,
        "cumoil": 5.0,
    }


def test_key_profile_recurses_into_objects_and_keeps_last_duplicate_key(
    spark, tmp_path
):
    texts = [
        '{"a": {"b": {"c": null}}, "l": [{"x": 1}]}',
        '{"a": {"z": 1}, "a": "1"}',
        '{"a.b": {}, "a": {"b": {}}}',
    ]
    texts += ['{"n": 1e999, "t": false}', '{"n": NaN}', "[1]", '{"cut": ', None]
    lines = [
        {"line_id": i, "fetched_at": NOON.replace(day=9 - i), "json_text": text}
        for i, text in enumerate(texts)
    ]
    export = {
        "line_id": 1,
        "file_name": "a",
        "landed_at": NOON,
        "json_text": '{"n": 2}',
    }
    profile_df = quality.json_key_profile(
        spark, write_tables(tmp_path, env_records=lines, well_json_lines=[export])
    )
    expected = [
        ("a", "object", 2, 7),
        ("a", "string", 1, 8),
        ("a.b", "object", 2, 7),
        ("a.b.c", "null", 1, 9),
        ("l", "array", 1, 9),
        ("n", "number", 1, 6),
        ("t", "boolean", 1, 6),
    ]
    expected_env_rows = [
        ("env_records", *key_stats, NOON.replace(day=day))
        for *key_stats, day in expected
    ]
    assert_rows_equal(
        profile_df, [*expected_env_rows, ("well_json_lines", "n", "number", 1, NOON)]
    )
    assert not re.search("Python|Arrow", get_executed_plan(profile_df))


def feed(*texts):
    return [
        {"line_id": i, "fetched_at": NOON, "json_text": text}
        for i, text in enumerate(texts)
    ]


def test_loads_all_fields_of_feed_with_thousands_of_keys(spark, tmp_path, warehouse):
    wide_record = {f"m{i}": str(i) for i in range(2500)} | {
        "County": "EAST",
        "M7": "other",
    }
    data_dir = write_tables(
        tmp_path / "in",
        env_records=feed('{"County": "x", "County": "EAST"}', json.dumps(wide_record)),
    )
    ingest.bronze_env_load(spark, data_dir, warehouse=warehouse)
    rows = sorted(warehouse.table("bronze", "well_header_env").read().collect())
    non_null_fields = [
        {
            field_name(name): value
            for name, value in row.asDict().items()
            if value is not None
        }
        for row in rows
    ]
    assert non_null_fields == [
        {"line_id": 0, "County": "EAST"},
        {"line_id": 1} | wide_record,
    ]


def test_deeply_nested_json_is_parsed_or_quarantined_with_correct_reason(
    spark, tmp_path, warehouse
):
    nested_arrays = "[" * 12_000 + '{"x": "]"}' + "]" * 12_000
    nested_objects = '{"a":' * 1100 + "1" + "}" * 1100
    deep_json = f' {{"County": 1, "l" : {nested_arrays}, "County": "É, \\"A\\"", "n": null, "Latitude": 36.5}}'
    template = f'{{"repo_id": "r", "uwi": {{"uwi": "1"}}, "%s": {{"remarks": {nested_objects}}}}}'
    exports = [
        {"line_id": i, "landed_at": NOON, "json_text": template % key}
        for i, key in enumerate(["new", "well"])
    ]
    data_dir = write_tables(
        tmp_path / "in",
        env_records=feed(deep_json, nested_objects, deep_json[:-1]),
        well_json_lines=exports,
    )

    ingested_df = steps.record_feed_ingest(spark, data_dir).select(
        "line_id", "county", "latitude"
    )
    assert_rows_equal(ingested_df, [(0, 'É, "A"', 36.5), (1, None, None)])
    record = parse_feed_records(
        spark.createDataFrame([(deep_json,)], "json_text string")
    ).first()
    assert record["values"] == ["36.5", None, 'É, "A"', nested_arrays, "1"]

    profile_df = (
        quality.json_key_profile(spark, data_dir)
        .filter("feed = 'env_records'")
        .select("member_path", "json_type")
    )
    nested_paths = [
        ("a" + ".a" * depth, "object" if depth < 1099 else "number")
        for depth in range(1100)
    ]
    assert_rows_equal(
        profile_df,
        [
            ("County", "string"),
            ("l", "array"),
            ("n", "null"),
            ("Latitude", "number"),
            *nested_paths,
        ],
    )

    assert (
        documents.load_nested_records(spark, data_dir, warehouse=warehouse).count() == 1
    )
    quarantine_df = warehouse.table("quarantine", "well_export_lines").read()
    assert_rows_equal(
        quarantine_df.select("line_id", "reason"), [(1, "field_nested_too_deeply")]
    )


def test_folder_load_quarantines_bad_records_and_reports_counts_per_file(
    spark, tmp_path, open_warehouse
):
    json_with_location = (
        '{"repo_id": "r", "uwi": {"uwi": ""}, "locat": {"lat": 1, "lon": 2}}'
    )
    file_contents = {
        "json/a 100%+.json": f'{json_with_location}\n\n{json_with_location}\n{{"repo_id": "r"}}\n{{"cut": \n',
        "json/empty": "",
        "csv/é.txt": 'Latitude,Longitude\r\n1,2\r\n\r\n"1\n",2\r\n1,2,3\r\n',
        "csv/header.csv": "Only Here\n",
        "csv/empty.csv": "",
    }
    for name, text in file_contents.items():
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_bytes(text.encode())
    for warehouse in (open_warehouse(), open_warehouse()):
        summary_df = folders.plain_folder_load(
            spark, str(tmp_path), warehouse=warehouse
        )
    expected_counts = [
        (2, 1, 1, 2),
        (0, 0, 0, 0),
        (2, 1, 0, 1),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
    ]
    assert_rows_equal(
        summary_df,
        [
            (*name.split("/"), *counts)
            for name, counts in zip(file_contents, expected_counts)
        ],
    )
    assert_rows_equal(
        warehouse.table("quarantine", "folder_reports").read(),
        [("é.txt", "1,2,3", "wrong_field_count")],
    )
    assert "Only Here" in warehouse.table("bronze", "folder_reports").read().columns


def test_landing_many_deliveries_creates_bounded_number_of_folders(spark, warehouse):
    deliveries = make_feed_files(*(f"API\n{i % 60}" for i in range(70)))
    folder = DeliveryFolder(warehouse, "landing")
    folder.land(spark.createDataFrame(deliveries, SCHEMAS["sp_files"]), "first")
    landed_paths = list(Path(warehouse.root.removeprefix("file:")).rglob("*.txt"))
    assert len(landed_paths) == 60 and len({path.parent for path in landed_paths}) <= 8
    assert_rows_equal(folder.read("first"), [tuple(row.values()) for row in deliveries])


def test_field_names_are_deduplicated_in_first_seen_order(spark):
    rows = [
        (3, ["b", "a", "b"]),
        (3, ["b", "a", "b"]),
        (1, ["z", "", "a"]),
        (2, None),
        (2, []),
        (None, ["y", "B"]),
    ]
    records_df = spark.createDataFrame(rows, "line_id long, names array<string>")
    assert collect_field_names(records_df) == ["b", "y", "z", "", "B", "a"]
    assert collect_field_names(records_df, ["line_id"]) == ["y", "B", "z", "", "a", "b"]
    assert collect_field_names(records_df.filter("line_id = 2")) == []


def test_collect_field_names_avoids_sort_aggregate(spark):
    assert collect_field_names(
        spark.range(100).selectExpr("array('b', string(id % 2)) AS names")
    ) == ["b", "0", "1"]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert (
        "posexplode" in plan and "HashAggregate" in plan and "SortAggregate" not in plan
    )


def test_ambiguous_field_names_resolve_to_unique_stable_columns():
    mapping = resolve_column_names(["API", "api", "file_name", ""], ["file_name"])
    assert (
        mapping["API"] == "API"
        and len({"file_name", *map(str.lower, mapping.values())}) == 5
    )
    assert [field_name(column) for column in mapping.values()] == list(mapping)
    assert resolve_column_names(
        ["api", "New"], ["file_name"], list(mapping.values())
    ) == mapping | {"New": "New"}


def test_normalized_header_collision_raises_before_writing(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "in", sp_files=make_feed_files("Well Num\n1", "Well_Num\n2")
    )
    with pytest.raises(ValueError, match="Well Num.*Well_Num"):
        ingest.normalize_column_names(spark, data_dir, warehouse=warehouse)
    assert warehouse.row_counts("bronze").isEmpty()


def test_report_loader_loads_each_csv_file_once(spark, tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    loader = ReportLoader(warehouse)
    inbox.mkdir()
    Path(inbox, "a+b c.csv").write_text("API,Lease Name\n007,A\n")
    loader.load(read_csv_folder(spark, str(inbox)))
    Path(inbox, "a+b c.csv").write_text("API\nchanged\n")
    Path(inbox, "b.csv").write_text('Elev. (ft),API\n"1,200",008\n')
    for _ in range(2):
        loader.load(read_csv_folder(spark, str(inbox)))
    assert loader.table.read().columns == [
        "file_name",
        "API",
        "Lease Name",
        "Elev. (ft)",
    ]
    assert_rows_equal(
        loader.table.read(),
        [("a+b c.csv", "007", "A", None), ("b.csv", "008", None, "1,200")],
    )


def test_bronze_preserves_all_fields_and_reports_rejected_records(
    spark, tables, warehouse
):
    data_dir = tables("sf0.001")
    ingest.rebuild_bronze(warehouse, data_dir)
    bronze_dfs = {
        name: spark.table(f"{warehouse.schema('bronze')}.well_header_{name}")
        for name in ("occ", "env", "sp")
    }
    assert {"objectid", "welltype"} <= set(bronze_dfs["occ"].columns)
    assert {"SpudDate", "Horizontal"} <= set(bronze_dfs["env"].columns)
    assert "Regulatory API" in bronze_dfs["sp"].columns

    rejected_df = (
        warehouse.table("quarantine", "env_rejected_lines").read().select("line_id")
    )
    source_df = spark.read.parquet(f"{data_dir}/env_records.parquet").select("line_id")
    assert_rows_equal(
        bronze_dfs["env"].select("line_id").union(rejected_df), source_df.collect()
    )
    assert warehouse.reported("bronze_env") == {"rejected_lines": rejected_df.count()}
    failed_count = (
        ingest.page_pull_audit(spark, data_dir).filter("status != 'complete'").count()
    )
    assert warehouse.reported("bronze_occ") == {"failed_pulls": failed_count}

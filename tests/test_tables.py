import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wellfix.sources.tables import KeyedTable
from wellfix.sources.warehouse import Warehouse


def rows(spark, *values):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, values)).replace('None', 'int(NULL)')} AS t(id, v)"
    )


def make_failing_df(df):
    """Return a version of the DataFrame that raises an error when evaluated."""
    return df.repartition(2).withColumn(
        "v", F.expr("if(id >= 0, raise_error('stopped'), v)")
    )


def test_replace_truncate_and_drop_persist_across_restarts(spark, open_warehouse):
    def open_table():
        return open_warehouse().table("gold", "t")

    open_table().replace(rows(spark, (1, 1)))
    open_table().replace(rows(spark, (2, 2)).withColumn("w", F.lit("x")))
    assert_rows_equal(open_table().read(), [(2, 2, "x")])
    open_table().truncate()
    assert (
        open_table().read().columns == ["id", "v", "w"]
        and open_table().read().isEmpty()
    )
    open_table().drop()
    with pytest.raises(LookupError):
        open_table().read()
    open_table().rebuild(rows(spark, (3, 3)))
    assert_rows_equal(open_table().read(), [(3, 3)])


def test_append_evolves_schema_and_is_idempotent_per_label(spark, open_warehouse):
    table = open_warehouse().batch_table("bronze", "t")
    table.append(rows(spark, (1, 1)), "a")
    table.append(rows(spark, (2, 2)).toDF("New `col`.", "id"), "b")
    reopened_table = open_warehouse().batch_table("bronze", "t")
    reopened_table.append(rows(spark, (9, 9)), "b")
    assert reopened_table.read().columns == ["id", "v", "New `col`."]
    assert_rows_equal(reopened_table.read(), [(1, 1, None), (2, None, 2)])
    with pytest.raises(ValueError, match="v:int"):
        reopened_table.append(rows(spark, (3, "text")))


def test_append_is_atomic_and_drop_clears_data_and_labels(spark, open_warehouse):
    table = open_warehouse().batch_table("bronze", "t")
    table.append(rows(spark, (1, 1)), "a")
    with pytest.raises(Exception, match="stopped"):
        table.append(make_failing_df(rows(spark, (2, 2))), "b")
    table = open_warehouse().batch_table("bronze", "t")
    assert_rows_equal(table.read(), [(1, 1)])
    table.append(rows(spark, (2, 2)), "b")
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])
    table.drop()
    open_warehouse().batch_table("bronze", "t").append(rows(spark, (3, 3)), "b")
    assert_rows_equal(open_warehouse().batch_table("bronze", "t").read(), [(3, 3)])


def test_upsert_replaces_entire_rows_and_is_atomic(spark, open_warehouse):
    table = open_warehouse().keyed_table("silver", "t", ["id"])
    assert table.upsert(rows(spark, (1, 1), (2, 2))) == {"inserted": 2, "updated": 0}
    assert table.upsert(rows(spark, (2, None), (3, 3))) == {"inserted": 1, "updated": 1}
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_df(rows(spark, (1, 7))))
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {table.name}"), [(1, 1), (2, None), (3, 3)]
    )
    reopened_table = open_warehouse().keyed_table("silver", "t", ["id"])
    assert_rows_equal(reopened_table.read(), [(1, 1), (2, None), (3, 3)])
    reopened_table.truncate()
    assert reopened_table.upsert(rows(spark, (2, 5))) == {"inserted": 1, "updated": 0}
    assert_rows_equal(reopened_table.read(), [(2, 5)])


@pytest.mark.parametrize("batch", [[(1, 1), (1, 2)], [(None, 1)]])
def test_upsert_rejects_duplicate_and_null_keys(spark, warehouse, batch):
    table = warehouse.keyed_table("silver", "t", ["id"])
    with pytest.raises(Exception, match="one row per non-null key"):
        table.upsert(rows(spark, *batch))
    assert not table.exists()


def test_merge_keeps_highest_version_per_key(spark, warehouse):
    table = warehouse.keyed_table("silver", "t", ["id"])
    table.merge(rows(spark, (1, 5), (1, 4), (2, None)), ["v"])
    table.merge(rows(spark, (1, 3), (2, 0), (3, None)), ["v"])
    assert_rows_equal(table.read(), [(1, 5), (2, 0), (3, None)])


def test_change_sets_are_compacted_into_snapshot(spark, warehouse, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 2)
    table = warehouse.keyed_table("silver", "t", ["id"])
    for step in range(5):
        table.apply(
            rows(spark, (step, step), (step - 2, None)),
            deleted=F.col("v").isNull(),
            label=f"step-{step}",
        )
    table.apply(rows(spark, (1, 1)), label="step-1")
    assert_rows_equal(table.read(), [(3, 3), (4, 4)])
    assert_rows_equal(table.lookup(rows(spark, (2, 0), (3, 0)).select("id")), [(3, 3)])
    assert len(table.superseded_folders()) == 3


def test_warehouses_cannot_share_schema_names(spark, warehouse, tmp_path):
    warehouse.schema("gold")
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).schema("gold")


def test_warehouse_rejects_root_with_unrelated_files_and_path_traversal(
    spark, warehouse, tmp_path
):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="holds other files"):
        Warehouse(spark, str(tmp_path))
    for name in ("..", "a/../..", ""):
        with pytest.raises(ValueError, match="does not name a folder"):
            warehouse.table("gold", name)


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "o'brien wells"), "odd_root_")
    assert_rows_equal(
        warehouse.table("gold", "a").replace(rows(spark, (1, 1))), [(1, 1)]
    )
    assert_rows_equal(
        warehouse.keyed_table("gold", "b", ["id"]).replace(rows(spark, (1, 1))),
        [(1, 1)],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["o'brien wells"]

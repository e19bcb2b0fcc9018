from datetime import date
from types import SimpleNamespace

import pytest

from holdfast.columns import CUSTOMER_ROLES
from holdfast.errors import DataError, SettingsError
from holdfast.sources import files, stores
from holdfast.sources.exports import read_export
from holdfast.sources.stores import InsertOnlyTable, KeyedTable
from holdfast.sources.tables import create_local_df
from tests.support import at, records, session_config

KEY_VALUE_SCHEMA = "key string, value int"
CSV_HEADER = "customer_id,Plan.Name,senior,tenure,monthly_charges,total_charges,churn\n"


def test_csv_columns_are_cast_to_declared_types(spark, tmp_path):
    # Synthetic test data.
    lines = ['007,"a, ""b""",1,12,29.85, ,Yes', "NA, x ,,n/a,-inf,1.5,No", "c3,None"]
    (tmp_path / "export.csv").write_text(CSV_HEADER + "\n".join(lines))
    assert sorted(
        read_export(spark, f"{tmp_path}/export.csv", CUSTOMER_ROLES.named).collect()
    ) == [
        (1, "007", 'a, "b"', 1, 12.0, 29.85, " ", "Yes"),
        (2, None, " x ", None, None, None, "1.5", "No"),
        (3, "c3", None, None, None, None, None, None),
    ]


def test_unparseable_csv_values_raise_unless_quarantined(spark, tmp_path):
    # Synthetic test data with deliberately invalid values.
    lines = [
        "c1,x,1.0,1,2,3,No",
        "c2,x,Yes,1,2,3,No",
        'c3,x,0,12 mo,"29,5",3,No',
        "c4,x,0.5,1,2,3,No",
    ]
    (tmp_path / "export.csv").write_text(CSV_HEADER + "\n".join(lines))
    with pytest.raises(DataError, match="3 row.* unreadable value"):
        read_export(spark, f"{tmp_path}/export.csv", CUSTOMER_ROLES.named)

    valid_df = read_export(
        spark,
        f"{tmp_path}/export.csv",
        CUSTOMER_ROLES.named,
        quarantine=f"{tmp_path}/aside",
    )
    assert valid_df.select("row_id", "senior").collect() == [(1, 1)]
    assert sorted(
        spark.read.parquet(f"{tmp_path}/aside")
        .select("row_id", "senior", "_reason")
        .collect()
    ) == [
        (2, "Yes", "senior is no int"),
        (3, "0", "tenure is no double, monthly_charges is no double"),
        (4, "0.5", "senior is no int"),
    ]


def test_undeclared_csv_columns_are_inferred_as_int_only_if_all_values_are_integers(
    spark, tmp_path
):
    (tmp_path / "export.csv").write_text(
        "rooms,code,size\n10,007,1\n2.0,12,3+\nNA,5,2\n"
    )
    rows = sorted(read_export(spark, f"{tmp_path}/export.csv", []).collect())
    assert rows == [(1, 10, "007", "1"), (2, 2, "12", "3+"), (3, None, "5", "2")]


def test_csv_row_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    for filename, ids in (("a.csv", range(1, 101)), ("b.csv", range(101, 401))):
        (tmp_path / filename).write_text(
            CSV_HEADER + "".join(f"{i},x,0,1,2,3,No\n" for i in ids)
        )
    with session_config(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = read_export(spark, str(tmp_path), CUSTOMER_ROLES.named).collect()
    assert sorted((row.row_id, int(row.customer_id)) for row in rows) == [
        (i, i) for i in range(1, 401)
    ]


@pytest.mark.parametrize(
    "line", ["c1,x,0,1,2,1,204.50,No", 'c1,"two\nlines",0,1,2,3,No']
)
def test_csv_line_with_extra_fields_or_broken_quoting_raises(spark, tmp_path, line):
    # Synthetic test data with a deliberately malformed line.
    (tmp_path / "export.csv").write_text(f"{CSV_HEADER}c0,x,0,1,2,3,No\n{line}\n")
    with pytest.raises(DataError, match="broken quoting or more fields"):
        read_export(spark, f"{tmp_path}/export.csv", CUSTOMER_ROLES.named)


def test_multiline_option_allows_newlines_in_fields(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        f'{CSV_HEADER}c1,"two\nlines",0,1,2,3,No\nc2,"short"\nc3,x,0,1,2,3,No\n'
    )
    rows = read_export(
        spark, f"{tmp_path}/export.csv", CUSTOMER_ROLES.named, multiline=True
    ).collect()
    assert [row[:3] for row in sorted(rows)] == [
        (1, "c1", "two\nlines"),
        (2, "c2", "short"),
        (3, "c3", "x"),
    ]


def test_parquet_export_gets_row_ids_when_missing(spark, tmp_path):
    spark.range(0, 50, 1, 3).write.parquet(f"{tmp_path}/export.parquet")
    assert sorted(read_export(spark, f"{tmp_path}/export.parquet", []).collect()) == [
        (n + 1, n) for n in range(50)
    ]


def test_export_missing_required_columns_raises(spark, tmp_path):
    (tmp_path / "export.csv").write_text("tenure,churn\n1,No\n")
    with pytest.raises(DataError, match="customer_id, monthly_charges, total_charges"):
        read_export(spark, f"{tmp_path}/export.csv", CUSTOMER_ROLES.named)


def test_keyed_table_keeps_latest_row_per_key_across_generations(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], revisions_per_generation=3)
    expected = {}
    for value, keys in enumerate([["a", None], ["b"], ["a"], [None, "c"], [], ["b"]]):
        table.put(
            create_local_df(spark, [(key, value) for key in keys], KEY_VALUE_SCHEMA)
        )
        expected |= dict.fromkeys(keys, value)
        assert dict(table.read(spark).collect()) == expected
    assert all("generation=3" in path for path in table.read(spark).inputFiles())


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"])
    table.upsert(create_local_df(spark, [("a", 1), ("b", None)], KEY_VALUE_SCHEMA))
    table.upsert(create_local_df(spark, [("a", 2), ("b", None)], KEY_VALUE_SCHEMA))
    assert spark.read.parquet(f"{tmp_path}/generation=1/revision=2").collect() == [
        ("a", 2)
    ]


def test_uncommitted_writes_are_ignored(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"])
    table.put(create_local_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    for uncommitted_dir in ("generation=1/revision=2", "generation=2/revision=1"):
        create_local_df(spark, [("a", 99)], KEY_VALUE_SCHEMA).write.parquet(
            f"{tmp_path}/{uncommitted_dir}"
        )
    assert dict(
        table.upsert(create_local_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)).collect()
    ) == {"a": 1, "b": 2}


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_insert_is_idempotent(spark, tmp_path, monkeypatch, broadcast_keys):
    monkeypatch.setattr(stores, "MAX_BROADCAST_KEYS", broadcast_keys)
    table = InsertOnlyTable(str(tmp_path), ["id"], "day", "time")
    rows = [(key, date(2025, 3, 1 + key % 2), at(key)) for key in range(6)]
    for batch in (rows[:4], rows[2:], []):
        table.insert(
            create_local_df(spark, batch, "id bigint, day date, time timestamp")
        )
    stored_df = table.read(spark).select("id", "day", "time")
    assert sorted(tuple(row.values()) for row in records(stored_df)) == rows


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/a.json", {"name": "Süd"})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{tmp_path}/a.json", {})
    assert files.read_json(spark, f"{tmp_path}/a.json") == {"name": "Süd"}


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        files.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

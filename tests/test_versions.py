"""Versioned tables are whole at any moment, and merges touch only the parts they must.

All rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from ordersmith.plans import cleaning, incremental
from ordersmith.schemas import CLEAN_ORDERS, RAW_ORDERS
from ordersmith.sources import versions


def raw(spark, *rows):
    """Raw order rows from (id, status, purchase time, delivery time)."""
    full = [(i, f"c-{i}", status, bought, None, None, delivered, None) for i, status, bought, delivered in rows]
    return spark.createDataFrame(full, RAW_ORDERS)


FIRST = [("a", "created", "2023-01-05 10:00:00", None), ("b", "created", "2023-02-05 10:00:00", None), ("n", "created", None, None)]
SECOND = [
    ("b", "approved", "2023-02-05 10:00:00", "2023-03-01 00:00:00"),  # comes again, and sorts first
    ("n", "approved", "2023-03-09 10:00:00", None),  # first seen without a date
    ("c", "created", "2023-03-05 10:00:00", None),
    ("c", "created", "2023-03-05 10:00:00", None),
    (None, "created", "2023-03-05 10:00:00", None),
]


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def folders(spark, path, version=None):
    return versions.listed_parts(spark, path, version)[1]


def test_merge_touches_only_its_periods(spark, tmp_path):
    path = f"{tmp_path}/orders"
    assert incremental.merge_raw_orders(spark, path, raw(spark, *FIRST)) == 1
    before = folders(spark, path)
    assert incremental.merge_raw_orders(spark, path, raw(spark, *SECOND)) == 2
    after = folders(spark, path)
    assert set(before) == {"2023-01", "2023-02", "undated"} and set(after) == {*before, "2023-03"}
    assert after["2023-01"] == before["2023-01"] and after["2023-02"] != before["2023-02"]
    assert rows_of(incremental.read_clean_orders(spark, path)) == rows_of(cleaning.clean_orders(raw(spark, *FIRST, *SECOND)))
    assert rows_of(incremental.read_clean_orders(spark, path, 1)) == rows_of(cleaning.clean_orders(raw(spark, *FIRST)))
    # An old snapshot of one order, handed in later, reads and writes that order's month alone.
    incremental.merge_raw_orders(spark, path, raw(spark, ("a", "created", None, None)))
    assert {p for p, f in folders(spark, path).items() if after[p] != f} == {"2023-01"}


def test_changes_between_versions(spark, tmp_path):
    path = f"{tmp_path}/orders"
    for part in (FIRST, SECOND, SECOND):
        incremental.merge_raw_orders(spark, path, raw(spark, *part))
    changes = rows_of(incremental.clean_order_changes(spark, path, 1, 2))
    assert changes == [
        ("b", "changed", "order_status,order_delivered_customer_date", "created", "approved"),
        ("c", "added", None, None, "created"),
        ("n", "changed", "order_status,order_purchase_timestamp", "created", "approved"),
    ]
    assert incremental.clean_order_changes(spark, path, 2, 3).count() == 0


@pytest.mark.parametrize("stop", ["before the parts", "after the parts", "in the list"])
def test_stopped_merge_leaves_the_old_version(spark, tmp_path, monkeypatch, stop):
    path = f"{tmp_path}/orders"
    incremental.merge_raw_orders(spark, path, raw(spark, *FIRST))
    old = rows_of(incremental.read_clean_orders(spark, path))

    class Stopped(Exception):
        pass

    def halt(*args, **kwargs):
        raise Stopped

    if stop == "before the parts":
        monkeypatch.setattr(incremental, "write_version", halt)
    elif stop == "after the parts":
        monkeypatch.setattr(type(spark), "createDataFrame", halt)
    else:
        # The list's file is written, but not yet moved to its place.
        from pyspark.sql.readwriter import DataFrameWriter

        def unfinished(writer, folder, *args, **kwargs):
            writer.text(f"{folder}/_temporary/0/task_0")
            raise Stopped

        monkeypatch.setattr(DataFrameWriter, "json", lambda self, folder, *a, **k: unfinished(self._df.select(F.to_json(F.struct("*"))).write, folder))
    batch = raw(spark, *SECOND) if stop != "after the parts" else spark.read.schema(RAW_ORDERS).json(_landed(tmp_path))
    with pytest.raises(Stopped):
        incremental.merge_raw_orders(spark, path, batch)
    monkeypatch.undo()
    assert versions.listed_parts(spark, path)[0] == 1
    assert rows_of(incremental.read_clean_orders(spark, path)) == old
    assert incremental.merge_raw_orders(spark, path, raw(spark, *SECOND)) == 2
    assert rows_of(incremental.read_clean_orders(spark, path)) == rows_of(cleaning.clean_orders(raw(spark, *FIRST, *SECOND)))


def _landed(tmp_path):
    """The second batch as a file, for a test in which no frame can be created."""
    import json

    lines = [json.dumps({"col0": i, "col1": f"c-{i}", "col2": s, "col3": b, "col6": d}) for i, s, b, d in SECOND]
    (tmp_path / "batch.json").write_text("\n".join(lines))
    return f"{tmp_path}/batch.json"


def test_emptied_parts_and_empty_batches(spark, tmp_path):
    path = f"{tmp_path}/totals"
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "id string, total double")
    incremental.replace_keys(spark, path, rows, rows.select("id"), "id")
    incremental.replace_keys(spark, path, rows.limit(0), rows.select("id"), "id")
    assert incremental.read_keyed(spark, path, rows.schema, "id").count() == 0
    assert rows_of(incremental.read_keyed(spark, path, rows.schema, "id", 1)) == [("a", 1.0), ("b", 2.0)]
    empty = f"{tmp_path}/none"
    assert incremental.read_clean_orders(spark, empty).count() == 0
    incremental.merge_raw_orders(spark, empty, raw(spark))
    assert incremental.read_clean_orders(spark, empty).schema == CLEAN_ORDERS

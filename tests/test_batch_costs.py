"""What a merge shuffles and writes depends on its batch, not on the table. All rows are made up for the tests."""

from pyspark.sql import functions as F

from ordersmith.operators import likely_matching
from ordersmith.plans import incremental
from ordersmith.schemas import CLEAN_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDER_PAYMENTS, RAW_ORDERS
from ordersmith.sources.versions import listed_parts


def test_likely_matching_loses_no_key(spark):
    rows = spark.range(200_000).selectExpr("cast(id AS string) AS k", "id")
    keys = spark.range(0, 400_000, 100).selectExpr("cast(id AS string) AS other")
    found = [r["id"] for r in likely_matching(rows, keys, "k", "other").collect()]
    assert set(found) >= set(range(0, 200_000, 100)) and len(found) == len(set(found)) < 2_200
    assert likely_matching(rows, keys.limit(0), "k", "other").count() == 0


def _merge(spark, root, batch_id, orders, paid):
    raw = spark.createDataFrame([(i, "c", "delivered", day, None, None, None, None) for i, day in orders], RAW_ORDERS)
    items = spark.createDataFrame([(i, 1, "p", "s", "2024-01-01 00:00:00", 5.0, 1.0) for i, _ in orders], RAW_ORDER_ITEMS)
    payments = spark.createDataFrame([(i, n, "card", 1, v) for n, (i, v) in enumerate(paid)], RAW_ORDER_PAYMENTS)
    customers = spark.createDataFrame([("c", "u", 1, "city", "SP")], CLEAN_CUSTOMERS)
    incremental.merge_order_facts(spark, root, batch_id, raw, items, payments, customers)
    return listed_parts(spark, f"{root}/order_facts")[1]


def test_facts_of_untouched_batches_stay_as_written(spark, tmp_path):
    root = str(tmp_path)
    days = [[(f"{d}-{n}", f"2023-0{d}-01 00:00:00") for n in range(40)] for d in (1, 2, 3)]
    first = _merge(spark, root, "day 1", days[0], [(i, 6.0) for i, _ in days[0]])
    second = _merge(spark, root, "day 2", days[1], [(i, 6.0) for i, _ in days[1]])
    assert second["day_1"] == first["day_1"]
    # A late payment of an order of the first day touches that day's part alone.
    third = _merge(spark, root, "day 3", days[2], [(i, 6.0) for i, _ in days[2]] + [("1-7", 2.0)])
    assert third["day_2"] == second["day_2"] and third["day_1"] != second["day_1"]
    again = _merge(spark, root, "day 2", days[1], [(i, 6.0) for i, _ in days[1]])
    assert {p for p in again if again[p] != third[p]} == {"day_2"}
    facts = {r["order_id"]: r["order_paid_total"] for r in incremental.read_order_facts(spark, root).collect()}
    assert facts == {i: 8.0 if i == "1-7" else 6.0 for day in days for i, _ in day}


def test_known_orders_are_found_without_collecting_keys(spark, tmp_path, monkeypatch):
    raw = lambda ids, day: spark.createDataFrame([(str(i), "c", "created", day, None, None, None, None) for i in ids], RAW_ORDERS)
    incremental.merge_raw_orders(spark, f"{tmp_path}/t", raw(range(50), "2023-01-05 10:00:00"))
    sent = []
    broadcast = F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sent.append(df.columns) or broadcast(df))
    incremental.merge_raw_orders(spark, f"{tmp_path}/t", raw(range(40, 60), "2023-02-05 10:00:00"))
    assert sent == [["__bucket", "__bits"]]
    assert incremental.read_clean_orders(spark, f"{tmp_path}/t").count() == 60


def test_small_batches_leave_the_rest_of_the_table_as_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "WAITING_ARRIVALS", 2)
    path, folders = f"{tmp_path}/t", [{}]
    raw = lambda *rows: spark.createDataFrame([(i, c, "created", day, None, None, None, None) for i, c, day in rows], RAW_ORDERS)
    batches = [
        [("a", "c5", "2023-01-05 10:00:00"), ("b", "c5", "2023-02-05 10:00:00")],
        [("a", "c1", "2023-03-05 10:00:00"), ("b", "c9", "2023-02-05 10:00:00")],
        [("d", "c5", None), ("b", "c2", "2023-02-05 10:00:00")],
        [("d", "c6", None)],
    ]
    wanted = [{"a": "c5", "b": "c5"}, {"a": "c1", "b": "c5"}, {"a": "c1", "b": "c2", "d": "c5"}, {"a": "c1", "b": "c2", "d": "c5"}]
    for n, (batch, orders) in enumerate(zip(batches, wanted), 1):
        assert incremental.add_raw_orders(spark, path, raw(*batch)) == n
        found = incremental.read_clean_orders(spark, path).collect()
        assert len(found) == len(orders) and {r["order_id"]: r["customer_id"] for r in found} == orders
        folders.append(listed_parts(spark, path)[1])
    assert folders[1].items() < folders[2].items()  # nothing was rewritten
    assert not any(part.startswith(incremental.ARRIVED) for part in folders[3])  # the third merged all
    changes = incremental.clean_order_changes(spark, path, 1, 3).collect()
    assert {(r["order_id"], r["change"]) for r in changes} == {("a", "changed"), ("b", "changed"), ("d", "added")}

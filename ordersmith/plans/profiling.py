"""Profiles and audits of the raw landings: what the cleaners see, change and remove.

Row-level audits tag each raw row with a stable row id, find survivors with the
same skew-safe keep-first as the cleaners, and join back on the unique row id,
so even a key holding a third of all rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersmith import config
from ordersmith.functions.money import nan_to_null
from ordersmith.functions.text import city_key, remove_spaces, trim_spaces
from ordersmith.operators import keep_first, orphans
from ordersmith.plans.cleaning import category_translations, name_order_columns
from ordersmith.schemas import ORDER_COLUMNS

ROW_ID = "__row_id"


# ---------------------------------------------------------------- column profiles


def _value(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    return nan_to_null(c) + 0.0 if isinstance(field.dataType, T.DoubleType) else c  # -0.0 equals 0.0


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _for_every_column(raw: dict[str, DataFrame], profile: DataFrame) -> DataFrame:
    """The profile with a row of zeros for each column of an empty table."""
    spark = profile.sparkSession
    columns = spark.createDataFrame(
        [(t, f.name) for t, df in raw.items() for f in df.schema.fields], "table_name string, column_name string"
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in profile.columns if c not in columns.columns]
    return columns.join(profile, columns.columns, "left").select(*columns.columns, *counts)


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs (NaN counts as NULL), exact distinct values and empty strings per raw column.

    Each table is unpivoted to narrow (column, value) cells, which are counted per value before the
    shuffle; the values of a column are then counted in turn. Whole rows are never copied.
    """
    values = _union(_as_cells(t, df) for t, df in raw.items()).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"),
    )
    return _for_every_column(raw, profile)


def _as_cells(table: str, df: DataFrame) -> DataFrame:
    """One row per (column, value) of a table: the table unpivoted, values as text."""
    cells = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), _value(f).cast("string").alias("value")) for f in df.schema.fields]
    )
    return df.select(F.lit(table).alias("table_name"), F.inline(cells))


def approx_column_profile(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """As raw_column_profile, with HyperLogLog++ estimates instead of exact distinct counts.

    Tables are unpivoted to (column, value) cells and one aggregation per
    column counts the cells, the NULL cells and sketches the values: each
    table is read once, and each task sends one small row per column through
    the shuffle, however many rows it read. Columns of an empty table still
    get a row (with zeros) from the declared column list.
    """
    profile = (
        _union(_as_cells(t, df) for t, df in raw.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.approx_count_distinct("value", rsd).alias("approx_distinct"),
        )
    )
    return _for_every_column(raw, profile)


# ---------------------------------------------------------------- vocabularies


def status_vocabulary(raw_orders: DataFrame, known: Iterable[str] = config.KNOWN_STATUSES) -> DataFrame:
    """Every raw status spelling (header rows excluded), its cleaned form, count and whether it is known."""
    rows = raw_orders.where(~F.col("col0").eqNullSafe(F.lit(config.ORDERS_HEADER_ID)))
    per_value = rows.groupBy(F.col("col2").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    cleaned = F.lower(remove_spaces("raw_status"))
    return per_value.select(
        "raw_status",
        cleaned.alias("order_status"),
        "rows",
        F.coalesce(cleaned.isin(list(known)), F.lit(False)).alias("is_known"),
    )


def invalid_state_codes(
    raw_customers: DataFrame, raw_sellers: DataFrame, states: Iterable[str] = config.VALID_STATES
) -> DataFrame:
    """Raw state spellings that fail validation after each cleaner's normalisation."""
    states = list(states)

    def one(df: DataFrame, source: str, col: str, normalise) -> DataFrame:
        per_value = df.groupBy(F.col(col).alias("raw_state")).agg(F.count(F.lit(1)).alias("rows"))
        norm = normalise(F.col("raw_state"))
        return per_value.select(
            F.lit(source).alias("source"), "raw_state", norm.alias("normalized_state"), "rows"
        ).where(F.col("normalized_state").isNull() | ~F.col("normalized_state").isin(states))

    return one(raw_customers, "customers", "customer_state", F.upper).unionByName(
        one(raw_sellers, "sellers", "seller_state", lambda c: F.upper(trim_spaces(c)))
    )


def city_spelling_variants(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """City keys with two or more distinct cleaned spellings across customers and sellers.

    Rows are counted per spelling first, so the key is computed once for each spelling.
    """
    cities = customers.select(F.col("customer_city").alias("city"), F.lit("c").alias("src")).unionByName(
        sellers.select(F.col("seller_city").alias("city"), F.lit("s").alias("src"))
    )
    spellings = cities.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count_if(F.col("src") == "c").alias("customer_rows"), F.count_if(F.col("src") == "s").alias("seller_rows")
    )
    return (
        spellings.groupBy(city_key("city").alias("city_key"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("customer_rows").alias("customer_rows"),
            F.sum("seller_rows").alias("seller_rows"),
        )
        .where(F.col("spellings") >= 2)
    )


# ---------------------------------------------------------------- key audits


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Natural keys on two or more raw rows, with how many distinct versions they have.

    Rows are first collapsed to distinct whole rows with counts (map-side
    combine), then summed per key, so a key repeated millions of times is
    never gathered row by row.
    """
    checks = [
        ("raw_orders", "col0", raw["raw_orders"].where(F.col("col0") != F.lit(config.ORDERS_HEADER_ID))),
        ("raw_customers", "customer_id", raw["raw_customers"]),
        ("raw_customers", "customer_unique_id", raw["raw_customers"]),
        ("raw_products", "product_id", raw["raw_products"]),
        ("raw_sellers", "seller_id", raw["raw_sellers"]),
    ]
    parts = []
    for table, key, df in checks:
        versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.where(F.col("rows") >= 2).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                "key_value",
                "rows",
                "distinct_rows",
            )
        )
    return _union(parts)


def orphan_report(
    orders_without_items: DataFrame,
    items_without_order: DataFrame,
    items_without_product: DataFrame,
    payments_without_order: DataFrame,
) -> DataFrame:
    """Each dangling key of the four orphan checks with the number of affected rows."""
    tagged = _union(
        [
            orders_without_items.select(F.lit("order_without_items").alias("orphan_kind"), F.col("order_id").alias("ref_key")),
            items_without_order.select(F.lit("item_without_order").alias("orphan_kind"), F.col("order_id").alias("ref_key")),
            items_without_product.select(F.lit("item_without_product").alias("orphan_kind"), F.col("product_id").alias("ref_key")),
            payments_without_order.select(F.lit("payment_without_order").alias("orphan_kind"), F.col("order_id").alias("ref_key")),
        ]
    )
    return tagged.groupBy("orphan_kind", "ref_key").agg(F.count(F.lit(1)).alias("n_rows"))


def orders_lost_to_customer_dedup(orders: DataFrame, customers: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Clean orders whose account is not among clean customers, with the cause."""
    lost = orphans(orders, customers, "customer_id").select("order_id", "customer_id")
    known = raw_customers.select("customer_id").distinct().withColumn("has_record", F.lit(True))
    person_survives = (
        raw_customers.select("customer_id", "customer_unique_id")
        .distinct()
        .join(customers.select("customer_unique_id").distinct(), "customer_unique_id", "left_semi")
        .select("customer_id")
        .distinct()
        .withColumn("person_survives", F.lit(True))
    )
    flagged = lost.join(known, "customer_id", "left").join(person_survives, "customer_id", "left")
    reason = (
        F.when(F.col("has_record").isNull(), F.lit("no_customer_record"))
        .when(F.col("person_survives").isNull(), F.lit("invalid_state"))
        .otherwise(F.lit("merged_into_other_account"))
    )
    return flagged.select("order_id", "customer_id", reason.alias("reason"))


def untranslated_categories(raw_products: DataFrame, raw_translation: DataFrame, items: DataFrame) -> DataFrame:
    """Categories with no English name (and the NULL category), their products and affected lines."""
    names = category_translations(raw_translation)
    untranslated = orphans(raw_products, names, "product_category_name")
    product_rows = untranslated.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("product_rows"))
    pairs = untranslated.where(F.col("product_id").isNotNull()).select("product_category_name", "product_id").distinct()
    lines = (
        items.select("product_id")
        .join(pairs, "product_id", "inner")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("affected_lines"))
    )
    return product_rows.join(lines, product_rows["product_category_name"].eqNullSafe(lines["product_category_name"]), "left").select(
        product_rows["product_category_name"],
        "product_rows",
        F.coalesce(lines["affected_lines"], F.lit(0)).cast("bigint").alias("affected_lines"),
    )


# ---------------------------------------------------------------- quarantine


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def _losers(tagged: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Rows of `tagged` that keep_first would not keep (ties broken by row id)."""
    survivors = keep_first(tagged, keys, order_by + [ROW_ID]).select(ROW_ID)
    return tagged.join(survivors, ROW_ID, "left_anti")


def _reasoned(df: DataFrame, reason: F.Column, columns: list[str]) -> DataFrame:
    return df.select(*columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine(raw: dict[str, DataFrame], states: Iterable[str] = config.VALID_STATES) -> dict[str, DataFrame]:
    """Rejected raw rows per raw table, each with the first cleaning rule it failed.

    The rules and their order are the cleaners'. Returns table name ->
    DataFrame of the raw columns plus `reason`.
    """
    states = list(states)
    out: dict[str, DataFrame] = {}

    # orders: id-less and header rows, then rows that lose the keep-first.
    ro = _with_row_id(raw["raw_orders"])
    cols = raw["raw_orders"].columns
    early = F.when(F.col("col0").isNull(), "null_id").when(F.col("col0") == config.ORDERS_HEADER_ID, "header")
    dup_o = _losers(name_order_columns(ro, carry=[ROW_ID]), ["order_id"], ORDER_COLUMNS[1:])
    out["raw_orders"] = _reasoned(ro, early, cols).unionByName(
        ro.join(dup_o.select(ROW_ID), ROW_ID, "left_semi").select(*cols, F.lit("duplicate_id").alias("reason"))
    )

    # customers: rows that lose the keep-first per person, then invalid states.
    rc = _with_row_id(raw["raw_customers"])
    ccols = raw["raw_customers"].columns
    dup_c = _losers(rc, ["customer_unique_id"], ["customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"])
    survivors_c = rc.join(dup_c.select(ROW_ID), ROW_ID, "left_anti")
    bad_state = F.upper("customer_state").isNull() | ~F.upper("customer_state").isin(states)
    out["raw_customers"] = dup_c.select(*ccols, F.lit("duplicate_unique_id").alias("reason")).unionByName(
        survivors_c.where(bad_state).select(*ccols, F.lit("invalid_state").alias("reason"))
    )

    # order lines: missing, NaN or negative prices.
    ri = raw["raw_order_items"]
    price = nan_to_null("price")
    out["raw_order_items"] = _reasoned(ri, F.when(price.isNull() | (price < 0), "bad_price"), ri.columns)

    # payments: missing order or value, non-positive value, then exact repeats.
    rp = _with_row_id(raw["raw_order_payments"])
    pcols = raw["raw_order_payments"].columns
    value = nan_to_null("payment_value")
    early_p = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(value.isNull(), "null_value")
        .when(value <= 0, "non_positive_value")
    )
    passing = rp.where(early_p.isNull()).withColumn("payment_value", value)
    out["raw_order_payments"] = _reasoned(rp, early_p, pcols).unionByName(
        _losers(passing, pcols, []).select(*pcols, F.lit("exact_duplicate").alias("reason"))
    )

    # products: NULL or untranslated category, then missing id.
    rpr = raw["raw_products"]
    names = category_translations(raw["raw_category_translation"])
    untranslated = orphans(rpr, names, "product_category_name")
    translated = rpr.join(names.select("product_category_name").distinct(), "product_category_name", "left_semi")
    out["raw_products"] = untranslated.select(*rpr.columns, F.lit("untranslated_category").alias("reason")).unionByName(
        translated.where(F.col("product_id").isNull()).select(*rpr.columns, F.lit("null_id").alias("reason"))
    )

    # sellers: missing id, rows that lose the keep-first, then invalid states.
    rs = _with_row_id(raw["raw_sellers"])
    scols = raw["raw_sellers"].columns
    norm = rs.where(F.col("seller_id").isNotNull()).withColumns(
        {"__city": F.lower(trim_spaces("seller_city")), "__state": F.upper(trim_spaces("seller_state"))}
    )
    dup_s = _losers(norm, ["seller_id"], ["seller_zip_code_prefix", "__city", "__state"])
    survivors_s = norm.join(dup_s.select(ROW_ID), ROW_ID, "left_anti")
    out["raw_sellers"] = (
        rs.where(F.col("seller_id").isNull())
        .select(*scols, F.lit("null_id").alias("reason"))
        .unionByName(dup_s.select(*scols, F.lit("duplicate_id").alias("reason")))
        .unionByName(
            survivors_s.where(F.col("__state").isNull() | ~F.col("__state").isin(states)).select(
                *scols, F.lit("invalid_state").alias("reason")
            )
        )
    )
    return out


# Every reason each cleaner can give, in the cleaner's order.
REJECT_REASONS = [
    ("raw_orders", "null_id"),
    ("raw_orders", "header"),
    ("raw_orders", "duplicate_id"),
    ("raw_customers", "duplicate_unique_id"),
    ("raw_customers", "invalid_state"),
    ("raw_order_items", "bad_price"),
    ("raw_order_payments", "null_order_id"),
    ("raw_order_payments", "null_value"),
    ("raw_order_payments", "non_positive_value"),
    ("raw_order_payments", "exact_duplicate"),
    ("raw_products", "untranslated_category"),
    ("raw_products", "null_id"),
    ("raw_sellers", "null_id"),
    ("raw_sellers", "duplicate_id"),
    ("raw_sellers", "invalid_state"),
]


def reject_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per (raw table, reason), zero counts included."""
    spark = next(iter(quarantined.values())).sparkSession
    counts = _union(
        df.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "reason", "n")
        for t, df in quarantined.items()
    )
    reasons = spark.createDataFrame(REJECT_REASONS, "table_name string, reason string")
    return reasons.join(counts, ["table_name", "reason"], "left").select(
        "table_name", "reason", F.coalesce("n", F.lit(0)).cast("bigint").alias("rejected_rows")
    )

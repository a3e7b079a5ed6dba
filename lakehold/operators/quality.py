"""Data quality: defect counts, integrity checks and column profiles.

Rule counts for a table are computed in one aggregation pass (``count_if``
per rule) and then unpivoted to one row per rule. Checks that need
duplicates group by the key with a map-side partial count. Profiles compute
every column's statistics in one aggregation per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.functions.dates import AS_OF, decode_int_date
from lakehold.functions.text import (
    COUNTRY_LABELS,
    GENDER_LABELS,
    MARITAL_LABELS,
    PRODUCT_LINE_LABELS,
    UNKNOWN,
    clean,
    code,
    country_label,
    has_edge_space,
    label,
)
from lakehold.operators.cleanse import reconcile_measures
from lakehold.operators.ranking import dealt_out
from lakehold.operators.sketches import approx_distinct
from lakehold.operators.star import UNKNOWN_KEY


def _rules_table(df: DataFrame, rules: Mapping[str, Column], duplicates: tuple[str, Column]) -> DataFrame:
    """One row per rule: ``rule``, ``rows_checked``, ``violations``; ``duplicates`` names a rule and its key."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(cond).alias(f"r_{name}") for name, cond in rules.items()]
    wide = df.agg(*aggs).withColumn(f"r_{duplicates[0]}", _rows_sharing_a_key(df, duplicates[1], F.lit(1)))
    names = [*rules, duplicates[0]]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"r_{n}").cast("long").alias("violations"))
        for n in names]))
    return wide.select(F.col("_rows").alias("rows_checked"), stacked.alias("_r")).select(
        F.col("_r.rule").alias("rule"), "rows_checked", F.col("_r.violations").alias("violations"))


def _with_copies(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with their copy count (NULLs compare equal).

    Most rows have no copy, so counting them before the shuffle would only take memory.
    """
    return dealt_out(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _rows_sharing_a_key(df: DataFrame, key: Column, rows: Column) -> Column:
    """How many rows have a non-NULL ``key`` that others have too, where each row of ``df`` stands for ``rows``."""
    keys = df.where(key.isNotNull()).groupBy(key.alias("_k")).agg(F.sum(rows).alias("n"))
    return keys.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("n")).scalar()


def _any_padded(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(has_edge_space(c), F.lit(False))
    return out


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


def _bag_rules(df: DataFrame, rules: Mapping[str, Column], key_rule: tuple[str, Column] = None
               ) -> DataFrame:
    """Rule counts over a bag, with ``repeated_row`` and optional duplicate-key rule.

    Rows are grouped into distinct rows with copy counts first, so each rule
    is a weighted count and repeats cost one shuffle in total.
    """
    copies = _with_copies(df)
    weighted = {name: F.sum(F.when(cond, F.col("_copies")).otherwise(0)) for name, cond in
                rules.items()}
    weighted["repeated_row"] = F.sum(F.col("_copies") - 1)
    wide = copies.agg(F.sum("_copies").alias("_rows"),
                      *[expr.alias(f"r_{n}") for n, expr in weighted.items()])
    names = list(weighted)
    if key_rule is not None:
        names.append(key_rule[0])
        wide = wide.withColumn(f"r_{key_rule[0]}", _rows_sharing_a_key(copies, key_rule[1], F.col("_copies")))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"),
                 F.coalesce(F.col(f"r_{n}"), F.lit(0)).cast("long").alias("violations"))
        for n in names]))
    return wide.select(F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows_checked"),
                       stacked.alias("_r")).select(
        F.col("_r.rule").alias("rule"), "rows_checked", F.col("_r.violations").alias("violations"))


def quality_report(df: DataFrame, rules: Mapping[str, Column],
                   duplicate_key: tuple[str, Column] | None = None) -> DataFrame:
    """One row per rule (``rule``, ``rows_checked``, ``violations``) over a bag of rows.

    ``rules`` maps a rule name to the condition a violating row meets;
    ``duplicate_key`` adds a rule counting rows whose non-NULL key repeats.
    ``repeated_row`` (rows minus distinct rows) is always included.
    """
    return _bag_rules(df, rules, duplicate_key)


def quality_customers(cust: DataFrame) -> DataFrame:
    """Defect counts in the bronze CRM customers, one row per rule."""
    return _bag_rules(cust, {
        "null_id": F.col("cst_id").isNull(),
        "padded_text": _any_padded(_text_columns(cust)),
        "bad_marital": ~F.coalesce(code("cst_marital_status").isin("M", "S"),
                                   F.lit(False)),
        "bad_gender": ~F.coalesce(code("cst_gndr").isin("F", "M"), F.lit(False)),
        "null_create_date": F.col("cst_create_date").isNull(),
    }, key_rule=("duplicate_id", F.col("cst_id")))


def quality_products(prd: DataFrame, categories: DataFrame) -> DataFrame:
    """Defect counts in the bronze CRM product versions, one row per rule."""
    cat_id = F.regexp_replace(F.substring(F.upper(clean("prd_key")), 1, 5), "-", "_")
    ids = categories.select(F.col("id").alias("_cat")).distinct().withColumn("_known", F.lit(True))
    with_cat = prd.join(ids, cat_id == F.col("_cat"), "left").drop("_cat")
    return _bag_rules(with_cat, {
        "null_cost": F.col("prd_cost").isNull(),
        "negative_cost": F.coalesce(F.col("prd_cost") < 0, F.lit(False)),
        "end_before_start": F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False)),
        "padded_text": _any_padded([c for c in _text_columns(prd)]),
        "bad_line": ~F.coalesce(code("prd_line").isin("M", "R", "S", "T"), F.lit(False)),
        "lower_case_key": F.coalesce(F.col("prd_key") != F.upper("prd_key"), F.lit(False)),
        "unknown_category": F.col("_known").isNull(),
    })


def quality_sales(sales: DataFrame) -> DataFrame:
    """Defect counts in the bronze CRM sales lines, one row per rule."""
    o, s, d = (decode_int_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    amount, qty, price = (F.col(c) for c in ("sls_sales", "sls_quantity", "sls_price"))
    missing = (F.coalesce(amount <= 0, F.lit(True)) | F.coalesce(qty <= 0, F.lit(True))
               | F.coalesce(price <= 0, F.lit(True)))
    all_pos = (amount > 0) & (qty > 0) & (price > 0)
    return _bag_rules(sales, {
        "bad_order_date": o.isNull(),
        "bad_ship_date": s.isNull(),
        "bad_due_date": d.isNull(),
        "ship_before_order": F.coalesce(s < o, F.lit(False)),
        "ship_after_due": F.coalesce(s > d, F.lit(False)),
        "missing_measure": missing,
        "measure_mismatch": F.coalesce(
            all_pos & (amount.cast("long") != qty.cast("long") * price.cast("long")), F.lit(False)),
        "null_customer": F.col("sls_cust_id").isNull(),
        "padded_product_key": F.coalesce(has_edge_space("sls_prd_key"),
                                         F.lit(False)),
    })


def quality_erp(demo: DataFrame, loc: DataFrame, cat: DataFrame, as_of: dt.date = AS_OF
                ) -> DataFrame:
    """Defect counts in the three bronze ERP tables, one row per table and rule."""
    d = demo.toDF(*[c.lower() for c in demo.columns])
    demo_rules = _rules_table(d, {
        "future_birthdate": F.coalesce(F.col("bdate") > F.lit(as_of), F.lit(False)),
        "null_birthdate": F.col("bdate").isNull(),
        "prefixed_key": F.coalesce(code("cid").startswith("X"), F.lit(False)),
        "bad_gender": ~label("gen", GENDER_LABELS).isin("Female", "Male"),
    }, ("duplicate_key", F.regexp_replace(code("cid"), "^X", "")))
    lo = loc.toDF(*[c.lower() for c in loc.columns])
    known = list(dict.fromkeys(COUNTRY_LABELS.values()))
    loc_rules = _rules_table(lo, {
        "dashed_key": F.coalesce(F.col("cid").contains("-"), F.lit(False)),
        "unknown_country": ~country_label("cntry").isin(*known),
    }, ("duplicate_key", F.regexp_replace(code("cid"), "-", "")))
    c = cat.toDF(*[x.lower() for x in cat.columns])
    cat_rules = _rules_table(c, {
        "padded_text": _any_padded(["id", "cat", "subcat", "maintenance"]),
    }, ("duplicate_id", clean("id")))
    return (demo_rules.select(F.lit("erp_cust_az12").alias("table_name"), "*")
            .unionByName(loc_rules.select(F.lit("erp_loc_a101").alias("table_name"), "*"))
            .unionByName(cat_rules.select(F.lit("erp_px_cat_g1v2").alias("table_name"), "*")))


def measure_repair_summary(bronze_sales: DataFrame) -> DataFrame:
    """Lines, raw and repaired sales per measure status.

    Repair keeps every bronze line in place, so raw and repaired amounts
    come from one projection of the bronze rows rather than a join.
    """
    measures = bronze_sales.select("sls_sales", "sls_quantity", "sls_price",
                                   F.col("sls_sales").alias("_raw_sales"))
    return reconcile_measures(measures).groupBy("measure_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_raw_sales").cast("long").alias("raw_sales"),
        F.sum("sls_sales").cast("long").alias("repaired_sales"))


# Bronze code columns and the label each silver step gives their values.
CODE_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
)


def _code_label(table: str, column: str) -> Column:
    raw = F.col("raw_value")
    if column == "cst_marital_status":
        return label(raw, MARITAL_LABELS)
    if column in ("cst_gndr", "gen"):
        return label(raw, GENDER_LABELS)
    if column == "prd_line":
        return label(raw, PRODUCT_LINE_LABELS)
    return country_label(raw)


def code_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each raw code value with its row count and the standard label it maps to."""
    out = None
    for table, column in CODE_COLUMNS:
        df = tables[table]
        src = next(c for c in df.columns if c.lower() == column)
        counts = df.groupBy(F.col(src).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        part = counts.select(F.lit(f"{table}.{column}").alias("column_name"), "raw_value",
                             _code_label(table, column).alias("label"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_customer_records(cust: DataFrame) -> DataFrame:
    """Customer ids held by two or more bronze rows, with what distinguishes them."""
    copies = _with_copies(cust.where(F.col("cst_id").isNotNull()))
    newest = copies.groupBy("cst_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("cst_create_date").alias("newest_create_date"))
    tied = (copies.join(newest.select("cst_id", "newest_create_date"), "cst_id")
            .where(F.col("cst_create_date") == F.col("newest_create_date"))
            .groupBy("cst_id").agg((F.count(F.lit(1)) >= 2).alias("tied_newest")))
    return (newest.where(F.col("rows") >= 2)
            .join(tied, "cst_id", "left")
            .select(F.col("cst_id").cast("long").alias("cst_id"),
                    F.col("rows").cast("long").alias("rows"),
                    F.col("distinct_rows").cast("long").alias("distinct_rows"),
                    "newest_create_date",
                    F.coalesce(F.col("tied_newest"), F.lit(False)).alias("tied_newest")))


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each product's versions in start order with the change in cost from the one before."""
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(), "prd_id")
    versions = products.where(F.col("prd_key").isNotNull())
    return versions.select(
        "prd_key", "prd_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "prd_start_dt", "prd_end_dt", "prd_cost",
        F.lag("prd_cost").over(w).alias("prev_cost"),
        (F.col("prd_cost") - F.lag("prd_cost").over(w)).cast("int").alias("cost_change"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"))


def customer_source_coverage(customers: DataFrame, demographics: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """How silver customers match ERP demographics and locations, plus ERP-only keys."""
    c = customers.select(F.upper("cst_key").alias("_key"))
    a = demographics.select(F.col("cid").alias("_key")).distinct().withColumn("_a", F.lit(True))
    l_ = locations.select(F.col("cid").alias("_key")).distinct().withColumn("_l", F.lit(True))
    combos = (c.join(a, "_key", "left").join(l_, "_key", "left")
              .groupBy(F.coalesce("_a", F.lit(False)).alias("in_demographics"),
                       F.coalesce("_l", F.lit(False)).alias("in_location"))
              .agg(F.count(F.lit(1)).alias("customers")))
    keys = c.where(F.col("_key").isNotNull()).distinct()
    # The two ERP-only counts are single numbers repeated on every row.
    only = lambda erp: erp.join(keys, "_key", "left_anti").agg(F.count(F.lit(1)).alias("n")).scalar()
    return combos.withColumn("erp_only_demographics", only(a)).withColumn("erp_only_locations", only(l_))


def integrity_report(fact: DataFrame, customers: DataFrame, products: DataFrame,
                     demographics: DataFrame) -> DataFrame:
    """Referential checks over the star, one row per check.

    One pass over the fact counts the lines of every customer and product. These
    counts are joined to the members of each dimension, by key, and all checks of
    a dimension are read off that.
    """
    lines = fact.groupingSets([["customer_key"], ["product_key"]], "customer_key", "product_key").agg(
        F.grouping("customer_key").alias("of_product"), F.count(F.lit(1)).alias("lines"))

    def checks(members: DataFrame, key: str, side: int, flags: Mapping[str, Column], prefix: str) -> DataFrame:
        per_key = members.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *(F.count_if(c).alias(f) for f, c in flags.items()))
        used = lines.where(F.col("of_product") == side).select(key, "lines")
        known, real = F.coalesce("n", F.lit(0)), F.col(key) != UNKNOWN_KEY
        counts = per_key.join(used, key, "full").agg(
            F.sum(F.when(~real, F.col("lines"))).alias(f"lines_unknown_{prefix}"),
            F.count_if(known > 1).alias(f"duplicate_{prefix}_keys"),
            F.sum(F.when(real & F.col("lines").isNull(), known)).alias(f"{prefix}s_without_sales"),
            *(F.sum(F.when(real, F.col(f))).alias(f) for f in flags))
        return counts.select(F.explode(F.array(*(F.struct(
            F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).cast("long").alias("value")) for c in counts.columns))).alias(
            "c")).select("c.*")

    demo_keys = demographics.select(F.col("cid").alias("_key")).distinct().withColumn("_known", F.lit(True))
    people = customers.join(demo_keys, F.upper("customer_number") == F.col("_key"), "left")
    return checks(people, "customer_key", 0, {
        "customers_without_demographics": F.col("_known").isNull(),
        "customers_without_location": F.col("country") == UNKNOWN}, "customer").unionByName(checks(
            products, "product_key", 1, {"products_without_category": F.col("category") == UNKNOWN}, "product"))


def orphan_sales_lines(fact_with_keys: DataFrame) -> DataFrame:
    """Sales lines whose customer or product is unknown to the dimensions, with source keys.

    Takes the fact built with its silver source keys kept
    (``fact_sales(..., with_source_keys=True)``), so no join back is needed.
    """
    fact = fact_with_keys
    missing = (F.when((F.col("customer_key") == UNKNOWN_KEY) & (F.col("product_key") == UNKNOWN_KEY),
                      "both")
               .when(F.col("customer_key") == UNKNOWN_KEY, "customer")
               .when(F.col("product_key") == UNKNOWN_KEY, "product"))
    return (fact.where(missing.isNotNull())
            .select("order_number", "sls_cust_id", "sls_prd_key", "order_date", "sales_amount",
                    missing.alias("missing")))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _as_text(col: Column, dtype: T.DataType) -> Column:
    """A value written as text; dates and timestamps in ISO form, which sorts like the value."""
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def sketch_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls and an estimate of the distinct values.

    All columns are counted and sketched in one pass; tasks pass on a row each.
    """
    columns = [(f.name, _as_text(F.col(f"`{f.name}`"), f.dataType)) for f in df.schema]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *(x for i, (_, text) in enumerate(columns) for x in (
        F.count(text).alias(f"n{i}"), approx_distinct(text).alias(f"d{i}"))))
    return wide.select("rows", F.explode(F.array(*(F.struct(
        F.lit(column).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"d{i}").alias("d"))
        for i, (column, _) in enumerate(columns)))).alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "rows", (F.col("rows") - F.col("c.n")).alias("null_count"),
        F.col("c.d").alias("approx_distinct"))


def profile_table(name: str, df: DataFrame, blanks: bool = False,
                  descriptions: Mapping[str, str] | None = None) -> DataFrame:
    """One row per column of ``df``: type, rows, nulls, distinct values, min and max.

    The table is read once and turned into ``(column, value)`` pairs, which
    are counted per distinct pair with a map-side partial aggregation; a
    second, small aggregation per column gives the statistics. This keeps
    the shuffle to one narrow row per distinct value, instead of expanding
    every row once per column as several ``count(DISTINCT)`` in one
    aggregate would.
    """
    fields = list(df.schema)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"),
                 _as_text(F.col(f"`{f.name}`"), f.dataType).alias("s"),
                 (F.col(f"`{f.name}`").cast("double") if isinstance(f.dataType, _NUMERIC)
                  else F.lit(None).cast("double")).alias("n"),
                 # Whole numbers are compared as such: a double is exact only up to 2^53.
                 (F.col(f"`{f.name}`").cast("long") if isinstance(f.dataType, T.IntegralType)
                  else F.lit(None).cast("long")).alias("w"))
        for i, f in enumerate(fields)])).alias("p")
    long = df.select(pairs).select("p.i", "p.s", "p.n", "p.w")
    values = long.groupBy("i", "s", "n", "w").agg(F.count(F.lit(1)).alias("c"))
    per = values.groupBy("i").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("s").isNull(), F.col("c")).otherwise(0)).alias("null_count"),
        F.count("s").alias("distinct"),
        F.sum(F.when(F.col("s").isNotNull() & clean(F.col("s")).isNull(), F.col("c"))
              .otherwise(0)).alias("blank_count"),
        F.min("n").alias("min_n"), F.max("n").alias("max_n"),
        F.min("w").alias("min_w"), F.max("w").alias("max_w"),
        F.min("s").alias("min_s"), F.max("s").alias("max_s"))
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), isinstance(f.dataType, _NUMERIC),
          isinstance(f.dataType, T.StringType), (descriptions or {}).get(f.name))
         for i, f in enumerate(fields)],
        "i int, column_name string, data_type string, numeric boolean, text boolean, "
        "description string")
    # Every column sees every row, so any column's pair count is the row count.
    joined = meta.join(per, "i", "left").withColumn(
        "rows", F.coalesce(F.max("rows").over(Window.partitionBy(F.lit(0))), F.lit(0)))
    cols = [F.lit(name).alias("table_name"), "column_name", (F.col("i") + 1).cast("int").alias("ordinal"), "data_type"]
    cols += [F.col("rows").cast("long").alias("rows"),
             F.coalesce(F.col("null_count"), F.col("rows")).cast("long").alias("null_count")]
    if blanks:
        cols.append(F.when(F.col("text"), F.coalesce(F.col("blank_count"), F.lit(0)))
                    .cast("long").alias("blank_count"))
    whole = F.col("data_type").isin("tinyint", "smallint", "int", "bigint")
    low = (F.when(F.col("numeric") & whole, F.col("min_w").cast("string"))
           .when(F.col("numeric"), F.col("min_n").cast("string"))
           .otherwise(F.col("min_s")))
    high = (F.when(F.col("numeric") & whole, F.col("max_w").cast("string"))
            .when(F.col("numeric"), F.col("max_n").cast("string"))
            .otherwise(F.col("max_s")))
    stamp = F.col("data_type").isin("timestamp", "timestamp_ntz")
    cols += [F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct_count"),
             F.when(stamp, F.substring(low, 1, 19)).otherwise(low).alias("min_value"),
             F.when(stamp, F.substring(high, 1, 19)).otherwise(high).alias("max_value")]
    if descriptions is not None:
        cols.append("description")
    return joined.select(*cols)

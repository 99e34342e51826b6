"""Jobs over the database income extract: typing, quarantine, snapshots, growth,
sector shares, top companies and the derived profit-and-loss statement."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.scalar import (
    date_in_year,
    digits_to_int,
    keyed_uniform,
    normalize_symbol,
    parse_utc_timestamp,
    to_money,
)
from lakeworks.operators.aggregates import latest_per_key
from lakeworks.operators.joins import zip_by_position as zip_rows
from lakeworks.operators.ranking import top_k_per_group
from lakeworks.operators.windows import yoy_change
from lakeworks.session import zone_path
from lakeworks.sources.files import export_csv, import_csv, land_snapshot, publish, read_json, write_csv
from lakeworks.sources.tables import read_table

RAW_COLUMNS = ["row_id", "company", "year", "revenue", "net_income", "created_at"]
REVENUE_UNIT = 100_000  # raw revenue is stated in units of 100,000
NET_INCOME_UNIT = 1_000_000  # raw net income is stated in units of 1,000,000
MONEY = "decimal(18,2)"
SEED = "42"


def type_income(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed view of the all-text extract, with the first reject reason (or NULL).

    With ``distinct`` whole-row repeats count once (one shuffle); callers that
    aggregate per key afterwards can skip it, since exact copies collapse there.
    """
    rows = raw.select(*RAW_COLUMNS)
    if distinct:
        rows = rows.distinct()
    company = normalize_symbol("company")
    year = digits_to_int("year")
    revenue = to_money("revenue")
    reason = (
        F.when(F.col("company").isNull() | (company == ""), F.lit("no_company"))
        .when(year.isNull(), F.lit("bad_year"))
        .when(revenue.isNull(), F.lit("bad_revenue"))
    )
    return rows.select(
        *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS],
        company.alias("company"),
        year.alias("year"),
        revenue.alias("revenue_raw"),
        to_money("net_income").alias("net_income_raw"),
        parse_utc_timestamp("created_at").alias("created_at"),
        reason.alias("reason"),
    )


def income_rejects_of(typed: DataFrame) -> DataFrame:
    """Rows that cannot be typed, kept as given text, with their first failing reason."""
    return typed.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS], "reason"
    )


def clean_income(raw: DataFrame) -> DataFrame:
    """One row per (company, year): the latest ``created_at`` wins, then the larger ``row_id``.

    The choice is a ``max(struct)`` aggregate, so restatements replace older
    figures with map-side partial aggregation and no per-key sort.  Exact
    copies of a row yield the same struct, so they collapse without a separate
    distinct.
    """
    typed = type_income(raw, distinct=False).where(F.col("reason").isNull()).withColumn("row_id", F.col("raw_row_id"))
    return latest_per_key(
        typed,
        keys=["company", "year"],
        order=[F.col("created_at"), F.col("row_id")],
        payload=["revenue_raw", "net_income_raw", "created_at", "row_id"],
    )


def clean_income_extract(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Type the income extract, quarantine rejects and write the transformation zone.

    Writes the quarantine table of rejects (with reasons) and the cleaned table
    as Parquet, and returns the cleaned table read back from the zone.
    """
    raw = read_table(spark, root, "income_extract")
    publish(income_rejects_of(type_income(raw)), zone_path(spark, "quarantine", "income_rejects", lake))
    path = zone_path(spark, "transformation", "income", lake)
    return publish(clean_income(raw), path)


def income_rejects(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Quarantine the extract rows that cannot be typed, each with its first failing reason."""
    raw = read_table(spark, root, "income_extract")
    path = zone_path(spark, "quarantine", "income_rejects", lake)
    return publish(income_rejects_of(type_income(raw)), path)


def income_file_exchange(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The cleaned extract after a round trip through files: semicolon CSV, and JSON records.

    Both file sets are written to the exports zone and read back with a declared schema;
    ``file_format`` tells which of them a row came through.
    """
    raw = read_table(spark, root, "income_extract").select(*RAW_COLUMNS)
    folder = zone_path(spark, "exports", f"income_extract/{uuid.uuid4().hex}", lake)
    export_csv(raw, f"{folder}/csv")
    raw.write.json(f"{folder}/json")
    texts = ", ".join(f"{c} string" for c in RAW_COLUMNS[1:])
    schema = f"row_id long, {texts}"
    read = {"csv": import_csv(spark, f"{folder}/csv", schema), "json": read_json(spark, f"{folder}/json", schema)}
    cleaned = [clean_income(rows).select(F.lit(name).alias("file_format"), "*") for name, rows in read.items()]
    return cleaned[0].unionByName(cleaned[1])


def land_income_snapshot(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, lake: str | None = None
) -> DataFrame:
    """Land the extract unchanged as the raw snapshot of ``run_date`` (default: today, UTC).

    The raw zone is partitioned by ``ingest_date``; writing a date replaces only
    that partition.  Returns that day's snapshot.
    """
    day = str(run_date or dt.datetime.now(dt.timezone.utc).date())
    raw = read_table(spark, root, "income_extract").select(*RAW_COLUMNS)
    path = zone_path(spark, "raw", "income_extract", lake)
    land_snapshot(raw, path, day)
    return spark.read.parquet(path).where(F.col("ingest_date") == F.lit(day).cast("date")).select(
        *RAW_COLUMNS, "ingest_date"
    )


def company_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per (company, year) in currency units; NULL if it is too large for the money type."""
    revenue = (F.col("revenue_raw") * F.lit(REVENUE_UNIT)).try_cast(MONEY)
    return clean.select("company", "year", revenue.alias("total_revenue"))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year revenue change per company, stored on the later year.

    A gap year or a zero base gives NULL, and a company's first year is NULL.
    """
    clean = clean_income(read_table(spark, root, "income_extract"))
    return yoy_change(company_revenue(clean), "company", "year", "total_revenue", align="current").select(
        "company", "year", "total_revenue", "yoy_change_pct"
    )


def revenue_growth_previous(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change stored on the earlier year, 0.0 on the table's latest year."""
    clean = clean_income(read_table(spark, root, "income_extract"))
    return yoy_change(company_revenue(clean), "company", "year", "total_revenue", align="previous").select(
        "company", "year", "total_revenue", "yoy_change_pct"
    )


def sector_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's revenue per fiscal year and its share of that year's total."""
    clean = clean_income(read_table(spark, root, "income_extract"))
    companies = read_table(spark, root, "companies").select(F.col("ticker").alias("company"), "sector_name")
    joined = company_revenue(clean).join(companies, on="company", how="inner").where(F.col("sector_name").isNotNull())
    per_sector = joined.groupBy("year", "sector_name").agg(
        F.sum("total_revenue").cast(MONEY).alias("revenue_sum"),
        F.countDistinct("company").alias("n_companies"),
    )
    year_total = F.sum("revenue_sum").over(Window.partitionBy("year"))
    share = F.try_divide(F.col("revenue_sum").cast("double"), year_total.cast("double"))
    return per_sector.select("year", "sector_name", "revenue_sum", share.alias("share"), "n_companies")


def sector_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year revenue change per sector, stored on the later year.

    Sector revenue is the sum over its listed companies (as in
    :func:`sector_revenue_share`); a missing previous year or a zero base gives NULL.
    """
    shares = sector_revenue_share(spark, root).select("sector_name", "year", "revenue_sum")
    return yoy_change(shares, "sector_name", "year", "revenue_sum", align="current").select(
        "sector_name", "year", "revenue_sum", "yoy_change_pct"
    )


def top_companies_by_revenue(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` companies with the largest revenue in each fiscal year, ties by company."""
    clean = clean_income(read_table(spark, root, "income_extract"))
    revenue = company_revenue(clean).withColumnRenamed("total_revenue", "revenue")
    ranked = top_k_per_group(revenue, ["year"], "revenue", k, ["company"])
    return ranked.select("year", "rank", "company", "revenue")


def pnl_columns(clean: DataFrame, rates: dict | None = None) -> DataFrame:
    """Derive the profit-and-loss statement columns from cleaned income rows.

    ``rates`` maps ``cogs``, ``expenses`` and ``interest`` to their share of
    revenue (columns or numbers).  By default each is a repeatable per-row draw
    keyed by ``row_id``: cost of goods up to 3% of revenue, expenses up to 5%,
    interest up to 0.26% (1% x 0.26), applied in that order of factors.
    Every money value is ``decimal(18,2)``, rounded half up where it is
    computed; margins are rounded after taking the percentage and are NULL on
    zero revenue.  Layered projections only, so no shuffle.
    """
    def u(salt: str):
        return keyed_uniform(SEED, salt, F.col("row_id"))

    def money(c):
        return c.try_cast(MONEY)

    def rate(name: str):
        value = (rates or {}).get(name)
        if value is None:
            return None
        return value if not isinstance(value, (int, float)) else F.lit(float(value))

    def cost(name: str, *factors: float):
        given = rate(name)
        scaled = rev.cast("double")
        if given is not None:
            return money(scaled * given)
        for f in factors:
            scaled = scaled * F.lit(f)
        return money(scaled * u(name))

    rev = F.col("revenue")
    layer1 = clean.select(
        "company",
        "year",
        "row_id",
        money(F.col("revenue_raw") * F.lit(REVENUE_UNIT)).alias("revenue"),
        money(F.col("net_income_raw") * F.lit(NET_INCOME_UNIT)).alias("net_income"),
    )
    layer2 = layer1.select(
        "*",
        cost("cogs", 0.03).alias("cogs"),
        cost("expenses", 0.05).alias("expenses"),
        cost("interest", 0.01, 0.26).alias("interest"),
        date_in_year(F.col("year"), u("date")).alias("statement_date"),
    )
    layer3 = layer2.select(
        "*",
        money(rev - F.col("cogs")).alias("gross_profit"),
        money(rev - (F.col("cogs") + F.col("expenses") + F.col("interest"))).alias("ebt"),
        money(F.try_divide(F.col("net_income"), rev) * F.lit(100)).alias("net_margin"),
        money(F.try_divide(rev - F.col("cogs"), rev) * F.lit(100)).alias("gross_margin"),
    )
    layer4 = layer3.select(
        "*",
        money(F.col("gross_profit") - F.col("expenses")).alias("ebit"),
        money(F.col("ebt") * F.lit(Decimal("0.15"))).alias("tax"),
    )
    return layer4.withColumn("net_profit", money(F.col("ebit") - F.col("interest") - F.col("tax")))


PNL_ORDER = [
    "company",
    "year",
    "revenue",
    "net_income",
    "net_margin",
    "cogs",
    "gross_profit",
    "expenses",
    "ebit",
    "interest",
    "ebt",
    "gross_margin",
    "tax",
    "net_profit",
    "sector",
    "statement_date",
]


def build_income_statement(clean: DataFrame, companies: DataFrame, rates: dict | None = None) -> DataFrame:
    """P&L per cleaned income row with the company's sector (NULL when unknown)."""
    sectors = companies.select(F.col("ticker").alias("company"), F.col("sector_name").alias("sector"))
    return pnl_columns(clean, rates).join(sectors, on="company", how="left").select(*PNL_ORDER)


def income_statement(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Derive and publish the profit-and-loss statement per company and year.

    Writes the statement table as Parquet to the production zone and a headed
    CSV export beside it; returns the table read back.
    """
    clean = clean_income(read_table(spark, root, "income_extract"))
    statement = build_income_statement(clean, read_table(spark, root, "companies"))
    path = zone_path(spark, "production", "income_statement", lake)
    published = publish(statement, path)
    write_csv(published, zone_path(spark, "exports", "income_statement_csv", lake))
    return published


def zip_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Pair the n-th cleaned income row (by company, year) with the n-th separately drawn date.

    The statement dates are drawn on their own table, one per cleaned row in
    ``row_id`` order, and attached purely by position: the n-th statement in
    company and year order gets the n-th drawn date.
    """
    clean = clean_income(read_table(spark, root, "income_extract"))
    statements = clean.select("company", "year", "revenue_raw")
    dates = clean.select(
        F.col("row_id").alias("draw_key"),
        date_in_year(F.col("year"), keyed_uniform(SEED, "date", F.col("row_id"))).alias("statement_date"),
    )
    paired = zip_rows(statements, dates, ["company", "year"], ["draw_key"])
    return paired.select("row_idx", "company", "year", "revenue_raw", "statement_date")


CLEAN_INCOME_SQL = """
WITH d AS (SELECT DISTINCT row_id, company, year, revenue, net_income, created_at FROM income_extract),
t AS (
  SELECT upper(trim(company)) AS company,
         CASE WHEN regexp_full_match(year, '[0-9]+') THEN try_cast(year AS INTEGER) END AS year,
         try_cast(replace(revenue, ',', '') AS DECIMAL(18,2)) AS revenue_raw,
         try_cast(replace(net_income, ',', '') AS DECIMAL(18,2)) AS net_income_raw,
         try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
         row_id
  FROM d
)
SELECT company, year, revenue_raw, net_income_raw, created_at, row_id FROM t
WHERE company IS NOT NULL AND company <> '' AND year IS NOT NULL AND revenue_raw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company, year ORDER BY created_at DESC NULLS LAST, row_id DESC) = 1
"""

INCOME_REJECTS_SQL = """
SELECT * FROM (
  SELECT row_id, company, year, revenue, net_income, created_at,
         CASE WHEN company IS NULL OR trim(company) = '' THEN 'no_company'
              WHEN year IS NULL OR NOT regexp_full_match(year, '[0-9]+') THEN 'bad_year'
              WHEN try_cast(replace(revenue, ',', '') AS DECIMAL(18,2)) IS NULL THEN 'bad_revenue' END AS reason
  FROM (SELECT DISTINCT row_id, company, year, revenue, net_income, created_at FROM income_extract)
) WHERE reason IS NOT NULL
"""

_COMPANY_REVENUE_SQL = f"""
c AS ({CLEAN_INCOME_SQL}),
r AS (SELECT company, year, CAST(revenue_raw * 100000 AS DECIMAL(18,2)) AS total_revenue FROM c)
"""

REVENUE_GROWTH_SQL = f"""
WITH {_COMPANY_REVENUE_SQL}
SELECT a.company, a.year, a.total_revenue,
       CASE WHEN b.total_revenue IS NULL OR b.total_revenue = 0 THEN NULL
            ELSE CAST(a.total_revenue - b.total_revenue AS DOUBLE) / CAST(b.total_revenue AS DOUBLE) * 100 END
         AS yoy_change_pct
FROM r a LEFT JOIN r b ON a.company = b.company AND b.year = a.year - 1
"""

REVENUE_GROWTH_PREVIOUS_SQL = f"""
WITH {_COMPANY_REVENUE_SQL}
SELECT a.company, a.year, a.total_revenue,
       CASE WHEN a.year = (SELECT max(year) FROM r) THEN 0.0
            WHEN b.total_revenue IS NULL OR a.total_revenue = 0 THEN NULL
            ELSE CAST(b.total_revenue - a.total_revenue AS DOUBLE) / CAST(a.total_revenue AS DOUBLE) * 100 END
         AS yoy_change_pct
FROM r a LEFT JOIN r b ON a.company = b.company AND b.year = a.year + 1
"""

SECTOR_REVENUE_SHARE_SQL = f"""
WITH {_COMPANY_REVENUE_SQL},
s AS (
  SELECT r.year, k.sector_name, CAST(sum(r.total_revenue) AS DECIMAL(18,2)) AS revenue_sum,
         count(DISTINCT r.company) AS n_companies
  FROM r JOIN companies k ON k.ticker = r.company WHERE k.sector_name IS NOT NULL GROUP BY ALL
)
SELECT year, sector_name, revenue_sum,
       CAST(revenue_sum AS DOUBLE) / CAST(sum(revenue_sum) OVER (PARTITION BY year) AS DOUBLE) AS share, n_companies
FROM s
"""

TOP_COMPANIES_BY_REVENUE_SQL = f"""
WITH {_COMPANY_REVENUE_SQL}
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC, company) AS INTEGER) AS rank,
       company, total_revenue AS revenue
FROM r QUALIFY rank <= 5
"""


def _u_sql(salt: str) -> str:
    return f"(('0x' || substr(md5('42|{salt}|' || row_id), 1, 8))::UBIGINT / 4294967296.0)"


INCOME_STATEMENT_SQL = f"""
WITH c AS ({CLEAN_INCOME_SQL}),
l1 AS (
  SELECT company, year, row_id, CAST(revenue_raw * 100000 AS DECIMAL(18,2)) AS revenue,
         TRY_CAST(net_income_raw * 1000000 AS DECIMAL(18,2)) AS net_income,
         {_u_sql('cogs')} AS u1, {_u_sql('expenses')} AS u2, {_u_sql('interest')} AS u3, {_u_sql('date')} AS u4
  FROM c
),
l2 AS (
  SELECT *, CAST(CAST(revenue AS DOUBLE) * 0.03 * u1 AS DECIMAL(18,2)) AS cogs,
            CAST(CAST(revenue AS DOUBLE) * 0.05 * u2 AS DECIMAL(18,2)) AS expenses,
            CAST(CAST(revenue AS DOUBLE) * 0.01 * 0.26 * u3 AS DECIMAL(18,2)) AS interest
  FROM l1
),
l3 AS (SELECT *, revenue - cogs AS gross_profit, revenue - (cogs + expenses + interest) AS ebt FROM l2),
l4 AS (SELECT *, gross_profit - expenses AS ebit, CAST(ebt * 0.15 AS DECIMAL(18,2)) AS tax FROM l3)
SELECT company, year, revenue, net_income,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(CAST(net_income AS DECIMAL(38,10)) * 100 / revenue AS DECIMAL(18,2)) END AS net_margin,
       cogs, gross_profit, expenses, ebit, interest, ebt,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(CAST(revenue - cogs AS DECIMAL(38,10)) * 100 / revenue AS DECIMAL(18,2)) END AS gross_margin,
       tax, CAST(ebit - interest - tax AS DECIMAL(18,2)) AS net_profit, k.sector_name AS sector,
       CAST(make_date(year, 1, 1) + CAST(floor(u4 * dayofyear(make_date(year, 12, 31))) AS INTEGER) AS DATE) AS statement_date
FROM l4 LEFT JOIN companies k ON k.ticker = l4.company
"""

SECTOR_YOY_GROWTH_SQL = f"""
WITH {_COMPANY_REVENUE_SQL},
s AS (
  SELECT k.sector_name, r.year, CAST(sum(r.total_revenue) AS DECIMAL(18,2)) AS revenue_sum
  FROM r JOIN companies k ON k.ticker = r.company WHERE k.sector_name IS NOT NULL GROUP BY ALL
)
SELECT a.sector_name, a.year, a.revenue_sum,
       CASE WHEN b.revenue_sum IS NULL OR b.revenue_sum = 0 THEN NULL
            ELSE CAST(a.revenue_sum - b.revenue_sum AS DOUBLE) / CAST(b.revenue_sum AS DOUBLE) * 100 END
         AS yoy_change_pct
FROM s a LEFT JOIN s b ON a.sector_name = b.sector_name AND b.year = a.year - 1
"""

INCOME_FILE_EXCHANGE_SQL = f"""
SELECT file_format, c.* FROM ({CLEAN_INCOME_SQL}) c CROSS JOIN (VALUES ('csv'), ('json')) f(file_format)
"""

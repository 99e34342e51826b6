"""Data-quality monitoring of the lake's raw inputs: daily outcomes of the
vendor API and per-ticker quality of the price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.scalar import normalize_symbol, utc_date
from lakeworks.operators.cleaning import classify_payloads
from lakeworks.plans.prices import CLEAN_QUOTES_SQL, dedupe_bars
from lakeworks.plans.statements import CLASSIFY_RESPONSES_SQL
from lakeworks.sources.tables import read_table


def daily_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Responses and usable statements per daily drop and outcome, for watching the vendor API."""
    labelled = classify_payloads(read_table(spark, root, "api_responses"))
    return labelled.groupBy("ingest_date", "outcome").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.coalesce(F.sum("n_statements"), F.lit(0)).cast("long").alias("n_statements"),
    )


DAILY_RESPONSE_OUTCOMES_SQL = f"""
SELECT ingest_date, outcome, count(*) AS n_responses, CAST(coalesce(sum(n_statements), 0) AS BIGINT) AS n_statements
FROM ({CLASSIFY_RESPONSES_SQL}) GROUP BY ingest_date, outcome
"""


def quote_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized ticker: bars landed, reloaded copies, missing prices, empty volumes and late bars.

    A late bar landed more than one day after its bar time.  Two partially
    aggregated group-bys (raw rows and de-duplicated bars) joined on the ticker.
    """
    quotes = read_table(spark, root, "quotes")
    raw = quotes.groupBy(normalize_symbol("company").alias("company")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("open").isNull()).alias("n_null_open"),
        F.count_if(F.col("close").isNull()).alias("n_null_close"),
        F.count_if(F.coalesce(F.col("volume"), F.lit(0)) == 0).alias("n_empty_volume"),
        F.count_if(F.col("ingested_at") > F.col("quote_ts") + F.expr("INTERVAL 1 DAY")).alias("n_late"),
    )
    bars = dedupe_bars(quotes).groupBy("company").agg(F.count(F.lit(1)).alias("n_bars"))
    joined = raw.join(bars, on="company", how="inner")
    return joined.select(
        "company",
        "n_rows",
        "n_bars",
        (F.col("n_rows") - F.col("n_bars")).alias("n_reloaded"),
        "n_null_open",
        "n_null_close",
        "n_empty_volume",
        "n_late",
    )


QUOTE_QUALITY_SQL = """
WITH q AS (SELECT upper(trim(company)) AS company, * EXCLUDE (company) FROM quotes),
raw AS (
  SELECT company, count(*) AS n_rows, count(*) FILTER (WHERE open IS NULL) AS n_null_open,
         count(*) FILTER (WHERE close IS NULL) AS n_null_close,
         count(*) FILTER (WHERE coalesce(volume, 0) = 0) AS n_empty_volume,
         count(*) FILTER (WHERE ingested_at > quote_ts + INTERVAL 1 DAY) AS n_late
  FROM q GROUP BY company
),
bars AS (SELECT company, count(*) AS n_bars FROM (SELECT DISTINCT company, quote_ts, open, close, volume FROM q) GROUP BY company)
SELECT raw.company, n_rows, n_bars, n_rows - n_bars AS n_reloaded, n_null_open, n_null_close, n_empty_volume, n_late
FROM raw JOIN bars USING (company)
"""


def late_quote_report(spark: SparkSession, root: str) -> DataFrame:
    """Price bars per UTC landing day and delay bucket (days between bar day and landing day).

    Buckets are ``0``, ``1``, ``2-7``, ``8-30`` and ``31+`` days; a bar landing before
    its bar day (clock skew) counts as ``0``.  Late bars are what change yearly
    prices after the fact, so this shows how much of each day's drop is backfill.
    """
    quotes = read_table(spark, root, "quotes")
    landed = utc_date(F.col("ingested_at"))
    delay = F.datediff(landed, utc_date(F.col("quote_ts")))
    bucket = (
        F.when(delay <= 0, "0")
        .when(delay == 1, "1")
        .when(delay <= 7, "2-7")
        .when(delay <= 30, "8-30")
        .otherwise("31+")
    )
    tagged = quotes.select(
        landed.alias("ingest_date"), bucket.alias("delay_bucket"), normalize_symbol("company").alias("company")
    )
    return tagged.groupBy("ingest_date", "delay_bucket").agg(
        F.count(F.lit(1)).alias("n_bars"), F.countDistinct("company").alias("n_companies")
    )


LATE_QUOTE_REPORT_SQL = """
WITH t AS (
  SELECT CAST(ingested_at AS DATE) AS ingest_date,
         date_diff('day', CAST(quote_ts AS DATE), CAST(ingested_at AS DATE)) AS delay,
         upper(trim(company)) AS company
  FROM quotes
)
SELECT ingest_date,
       CASE WHEN delay <= 0 THEN '0' WHEN delay = 1 THEN '1' WHEN delay <= 7 THEN '2-7'
            WHEN delay <= 30 THEN '8-30' ELSE '31+' END AS delay_bucket,
       count(*) AS n_bars, count(DISTINCT company) AS n_companies
FROM t GROUP BY ALL
"""


def late_quote_years(spark: SparkSession, root: str) -> DataFrame:
    """How much each company-year's roll-up depends on bars that landed late.

    Over de-duplicated bars (as for the yearly prices), per company and UTC
    year: all bars and late bars (landed more than a day after the bar time),
    summed volume with and without the late bars, and the closing price of the
    latest bar with and without them (ties by the smaller quote id).  One
    partially aggregated group-by with conditional aggregates.
    """
    bars = dedupe_bars(read_table(spark, root, "quotes"))
    late = F.col("ingested_at") > F.col("quote_ts") + F.expr("INTERVAL 1 DAY")
    last = F.struct(F.col("quote_ts"), (-F.col("quote_id")).alias("neg_id"), F.col("close"))
    agg = bars.groupBy("company", "year").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        F.coalesce(F.sum(F.when(~late, F.col("volume"))), F.lit(0)).cast("long").alias("volume_on_time"),
        F.max(last).alias("_last"),
        F.max(F.when(~late, last)).alias("_last_on_time"),
    )
    return agg.select(
        "company",
        "year",
        "n_bars",
        "n_late",
        "volume",
        "volume_on_time",
        F.col("_last.close").alias("close"),
        F.col("_last_on_time.close").alias("close_on_time"),
    )


LATE_QUOTE_YEARS_SQL = f"""
WITH b AS ({CLEAN_QUOTES_SQL}),
t AS (
  SELECT *, ingested_at > quote_ts + INTERVAL 1 DAY AS late,
         row_number() OVER (PARTITION BY company, year ORDER BY quote_ts DESC, quote_id) AS rn_all,
         row_number() OVER (PARTITION BY company, year, ingested_at > quote_ts + INTERVAL 1 DAY
                            ORDER BY quote_ts DESC, quote_id) AS rn_group
  FROM b
)
SELECT company, year, count(*) AS n_bars, count(*) FILTER (WHERE late) AS n_late,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(volume) FILTER (WHERE NOT late), 0) AS BIGINT) AS volume_on_time,
       max(close) FILTER (WHERE rn_all = 1) AS close,
       max(close) FILTER (WHERE NOT late AND rn_group = 1) AS close_on_time
FROM t GROUP BY company, year
"""


def sector_statement_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and fiscal year, companies with income figures only, API statements only, or both.

    Distinct (company, year) keys of the cleaned income extract and of the current
    API statements are full-outer joined (both sides are small, one row per key),
    then the companies' sectors are attached; unlisted tickers and NULL sectors
    are left out.
    """
    from lakeworks.plans.income import clean_income
    from lakeworks.plans.statements import clean_statement_rows, parse_statements

    income_keys = clean_income(read_table(spark, root, "income_extract")).select(
        "company", "year", F.lit(True).alias("has_income")
    )
    statement_keys = (
        clean_statement_rows(parse_statements(read_table(spark, root, "api_responses")))
        .where(F.col("calendar_year").isNotNull())
        .select(F.col("symbol").alias("company"), F.col("calendar_year").alias("year"))
        .distinct()
        .withColumn("has_statement", F.lit(True))
    )
    keys = income_keys.join(statement_keys, on=["company", "year"], how="full")
    sectors = read_table(spark, root, "companies").select(F.col("ticker").alias("company"), "sector_name")
    tagged = keys.join(sectors, on="company", how="inner").where(F.col("sector_name").isNotNull())
    inc, st = F.coalesce(F.col("has_income"), F.lit(False)), F.coalesce(F.col("has_statement"), F.lit(False))
    return tagged.groupBy("sector_name", "year").agg(
        F.count_if(inc & ~st).alias("n_income_only"),
        F.count_if(st & ~inc).alias("n_statement_only"),
        F.count_if(inc & st).alias("n_both"),
    )


def _sector_statement_coverage_sql() -> str:
    from lakeworks.plans.income import CLEAN_INCOME_SQL
    from lakeworks.plans.statements import CURRENT_STATEMENTS_SQL

    return f"""
WITH {CURRENT_STATEMENTS_SQL},
i AS (SELECT company, year FROM ({CLEAN_INCOME_SQL})),
s AS (SELECT DISTINCT symbol AS company, calendar_year AS year FROM cur WHERE calendar_year IS NOT NULL),
k AS (
  SELECT coalesce(i.company, s.company) AS company, coalesce(i.year, s.year) AS year,
         i.company IS NOT NULL AS inc, s.company IS NOT NULL AS st
  FROM i FULL OUTER JOIN s ON i.company = s.company AND i.year = s.year
)
SELECT c.sector_name, k.year, count(*) FILTER (WHERE inc AND NOT st) AS n_income_only,
       count(*) FILTER (WHERE st AND NOT inc) AS n_statement_only, count(*) FILTER (WHERE inc AND st) AS n_both
FROM k JOIN companies c ON c.ticker = k.company WHERE c.sector_name IS NOT NULL GROUP BY c.sector_name, k.year
"""


SECTOR_STATEMENT_COVERAGE_SQL = _sector_statement_coverage_sql()

"""Jobs that follow the vendor's statements through time and hold them against other
sources: their versions, the database extract, and prices around each filing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.functions.scalar import normalize_symbol, parse_date, parse_utc_timestamp, utc_date
from lakeworks.operators.aggregates import latest_per_key
from lakeworks.operators.cleaning import classify_payloads
from lakeworks.plans.income import CLEAN_INCOME_SQL, MONEY, NET_INCOME_UNIT, REVENUE_UNIT, clean_income
from lakeworks.plans.prices import CLEAN_QUOTES_SQL, dedupe_bars
from lakeworks.plans.statements import CURRENT_STATEMENTS_SQL, STATEMENT_SCHEMA, clean_statement_rows, parse_statements
from lakeworks.session import zone_path
from lakeworks.sources.files import publish, read_json, write_json_arrays
from lakeworks.sources.tables import read_table

COLLECTED_SCHEMA = f"ticker string, response_id long, element_pos int, {STATEMENT_SCHEMA}"


def collect_statements(spark: SparkSession, root: str, run_date: dt.date | str | None = None, lake: str | None = None) -> DataFrame:
    """Statements in the vendor's latest answer for each listed company, by way of a dated JSON drop.

    The drop holds files with one array of records each; it is written and read back with
    a declared schema, and its rows are returned.  Tickers whose answer has no statements,
    or that have no answer, are listed with the reason in the quarantine.
    """
    day = str(run_date or dt.datetime.now(dt.timezone.utc).date())
    tickers = read_table(spark, root, "companies").select("ticker").distinct()
    asked = read_table(spark, root, "api_responses").join(tickers, F.col("symbol") == F.col("ticker"), "left_semi")
    order = [F.col("requested_at"), F.col("response_id")]
    answers = latest_per_key(asked.withColumnRenamed("symbol", "ticker"), ["ticker"], order, ["response_id", "http_status", "body"])

    drop = zone_path(spark, "raw", "vendor_drops", lake)
    found = parse_statements(answers, keep=("ticker", "response_id"))
    started = dt.datetime.now(dt.timezone.utc)
    path = f"{drop}/ingest_date={day}/collected={started:%Y%m%d-%H%M%S-%f}"
    write_json_arrays(found, path)

    outcomes = tickers.join(classify_payloads(answers).select("ticker", "outcome", "n_statements"), "ticker", "left")
    missing = outcomes.where(F.coalesce("n_statements", F.lit(0)) == 0)
    publish(missing.select("ticker", F.coalesce("outcome", F.lit("no_answer")).alias("reason")), zone_path(spark, "quarantine", "tickers_without_statements", lake))
    return read_json(spark, path, COLLECTED_SCHEMA, multi_line=True)


def reconcile_income_sources(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and net income per company and year in the database extract and in the vendor's statements.

    ``source`` tells which of the two has the year; of several fiscal years that end in
    one calendar year, the latest counts.
    """
    extract = clean_income(read_table(spark, root, "income_extract")).select(
        "company",
        "year",
        (F.col("revenue_raw") * REVENUE_UNIT).try_cast(MONEY).alias("extract_revenue"),
        (F.col("net_income_raw") * NET_INCOME_UNIT).try_cast(MONEY).alias("extract_net_income"),
        F.lit(True).alias("_extract"),
    )
    clean = clean_statement_rows(parse_statements(read_table(spark, root, "api_responses"))).where(F.col("calendar_year").isNotNull())
    api = latest_per_key(clean, ["symbol", "calendar_year"], [F.col("fiscal_date")], ["revenue", "net_income"]).select(
        F.col("symbol").alias("company"),
        F.col("calendar_year").alias("year"),
        F.col("revenue").alias("api_revenue"),
        F.col("net_income").alias("api_net_income"),
        F.lit(True).alias("_api"),
    )
    base = F.col("extract_revenue").cast("double")
    return extract.join(api, ["company", "year"], "full").select(
        "company",
        "year",
        F.when(F.col("_extract") & F.col("_api"), "both").when(F.col("_extract"), "extract").otherwise("api").alias("source"),
        "extract_revenue",
        "api_revenue",
        (F.try_divide(F.col("api_revenue") - base, base) * 100).alias("revenue_diff_pct"),
        "extract_net_income",
        "api_net_income",
    )


RECONCILE_INCOME_SOURCES_SQL = f"""
WITH {CURRENT_STATEMENTS_SQL},
x AS (
  SELECT company, year, CAST(revenue_raw * {REVENUE_UNIT} AS DECIMAL(18,2)) AS extract_revenue,
         CAST(net_income_raw * {NET_INCOME_UNIT} AS DECIMAL(18,2)) AS extract_net_income, 1 AS x FROM ({CLEAN_INCOME_SQL})
),
a AS (
  SELECT symbol AS company, calendar_year AS year, revenue AS api_revenue, net_income AS api_net_income, 1 AS a
  FROM cur WHERE calendar_year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, calendar_year ORDER BY fiscal_date DESC) = 1
)
SELECT company, year, CASE WHEN x = 1 AND a = 1 THEN 'both' WHEN x = 1 THEN 'extract' ELSE 'api' END AS source,
       extract_revenue, api_revenue,
       CASE WHEN extract_revenue <> 0 THEN (api_revenue - extract_revenue::DOUBLE) / extract_revenue::DOUBLE * 100 END AS revenue_diff_pct,
       extract_net_income, api_net_income
FROM x FULL JOIN a USING (company, year)
"""


def _runs(rows: DataFrame, keys: list[str], figures: list[str]) -> DataFrame:
    """Join neighbours in time whose figures are the same: their first ``at`` and the sum of ``n``."""
    in_time = Window.partitionBy(*keys).orderBy("at")
    same = F.lag(F.lit(True)).over(in_time)
    for figure in figures:
        same = same & F.col(figure).eqNullSafe(F.lag(figure).over(in_time))
    started = rows.withColumn("_starts", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(in_time))
    return started.groupBy(*keys, "_run", *figures).agg(F.min("at").alias("at"), F.sum("n").alias("n"))


def statement_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each vendor statement with the time span in which it was current.

    Responses that repeat the same figures are first joined within each month and then
    over months, so a company that is asked very often is not sorted by one task.
    """
    landed = parse_statements(read_table(spark, root, "api_responses")).select(
        normalize_symbol("symbol").alias("symbol"), parse_date("date").alias("fiscal_date"), "requested_at", "response_id", "element_pos", "revenue", "net_income"
    )
    named = landed.where((F.col("symbol") != "") & F.col("fiscal_date").isNotNull())
    once = named.groupBy("symbol", "fiscal_date", "requested_at", "response_id").agg(F.min(F.struct("element_pos", "revenue", "net_income")).alias("_first"))
    rows = once.select(
        "symbol",
        "fiscal_date",
        F.struct("requested_at", "response_id").alias("at"),
        F.date_trunc("month", "requested_at").alias("month"),
        F.col("_first.revenue").alias("revenue"),
        F.col("_first.net_income").alias("net_income"),
        F.lit(1).cast("long").alias("n"),
    )
    keys, figures = ["symbol", "fiscal_date"], ["revenue", "net_income"]
    versions = _runs(_runs(rows, [*keys, "month"], figures), keys, figures)
    in_time = Window.partitionBy(*keys).orderBy("at")
    return versions.select(
        *keys,
        F.row_number().over(in_time).alias("version"),
        *figures,
        F.col("at.requested_at").alias("valid_from"),
        F.lead("at.requested_at").over(in_time).alias("valid_to"),
        F.col("n").alias("n_responses"),
    )


STATEMENT_HISTORY_SQL = f"""
WITH {CURRENT_STATEMENTS_SQL},
o AS (
  SELECT * FROM c WHERE symbol <> '' AND fiscal_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_date, response_id ORDER BY element_pos) = 1
),
s AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND revenue IS NOT DISTINCT FROM lag(revenue) OVER w
                      AND net_income IS NOT DISTINCT FROM lag(net_income) OVER w THEN 0 ELSE 1 END AS starts
  FROM o WINDOW w AS (PARTITION BY symbol, fiscal_date ORDER BY requested_at, response_id)
),
v AS (SELECT *, sum(starts) OVER (PARTITION BY symbol, fiscal_date ORDER BY requested_at, response_id) AS version FROM s)
SELECT symbol, fiscal_date, CAST(version AS INTEGER) AS version, revenue, net_income, min(requested_at) AS valid_from,
       lead(min(requested_at)) OVER (PARTITION BY symbol, fiscal_date ORDER BY version) AS valid_to, count(*) AS n_responses
FROM v GROUP BY symbol, fiscal_date, version, revenue, net_income
"""


def _bar(found: Column, name: str) -> list[Column]:
    return [found["quote_ts"].alias(f"{name}_ts"), found["close"].alias(f"close_{name}")]


def filing_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Last close before each statement's filing was accepted, first close after, and the change between them.

    Bars of the filing's own day are matched by company and day.  For other days only
    the first and last bar of each day take part, so the bars of a company are never in
    one task together.
    """
    statements = clean_statement_rows(parse_statements(read_table(spark, root, "api_responses")))
    form = F.col("filing.accepted").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    statements = statements.select(F.col("symbol").alias("company"), "fiscal_date", "eps", F.when(form, parse_utc_timestamp("filing.accepted")).alias("accepted"))
    statements = statements.withColumn("day", F.unix_date(utc_date("accepted")))
    bars = dedupe_bars(read_table(spark, root, "quotes")).where(F.col("close").isNotNull()).withColumn("day", F.unix_date(utc_date("quote_ts")))
    latest, earliest = (F.struct("quote_ts", (sign * F.col("quote_id")).alias("order"), "close") for sign in (-1, 1))

    daily = bars.groupBy("company", "day").agg(F.min(earliest).alias("first"), F.max(latest).alias("last"))
    filings = statements.where(F.col("day").isNotNull())
    events = daily.unionByName(filings.select("company", "day", "fiscal_date"), allowMissingColumns=True)
    other_days = lambda order: Window.partitionBy("company").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    around = events.select(
        "company",
        "fiscal_date",
        F.last("last", ignorenulls=True).over(other_days(F.col("day"))).alias("day_before"),
        F.last("first", ignorenulls=True).over(other_days(-F.col("day"))).alias("day_after"),
    ).where(F.col("fiscal_date").isNotNull())
    early = F.col("quote_ts") < F.col("accepted")
    same_day = filings.join(bars, ["company", "day"]).groupBy("company", "fiscal_date").agg(
        F.max(F.when(early, latest)).alias("just_before"), F.min(F.when(~early, earliest)).alias("just_after")
    )
    found = statements.join(around, ["company", "fiscal_date"], "left").join(same_day, ["company", "fiscal_date"], "left")
    priced = found.select(
        F.col("company").alias("symbol"),
        "fiscal_date",
        "accepted",
        *_bar(F.coalesce("just_before", "day_before"), "before"),
        *_bar(F.coalesce("just_after", "day_after"), "after"),
        "eps",
    )
    change = F.try_divide(F.col("close_after") - F.col("close_before"), F.col("close_before")) * 100
    return priced.select("*", change.alias("change_pct"), F.try_divide("close_after", "eps").alias("pe_ratio")).drop("eps")


FILING_PRICE_REACTION_SQL = f"""
WITH {CURRENT_STATEMENTS_SQL},
s AS (
  SELECT symbol, fiscal_date, eps,
         CASE WHEN regexp_full_match(filing_accepted, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(filing_accepted, '%Y-%m-%d %H:%M:%S') END AS accepted
  FROM f
),
q AS (SELECT company, CAST(quote_ts AS TIMESTAMP) AS quote_ts, close, quote_id FROM ({CLEAN_QUOTES_SQL}) WHERE close IS NOT NULL),
b AS (
  SELECT s.symbol, s.fiscal_date, q.quote_ts AS before_ts, q.close AS close_before FROM s JOIN q ON q.company = s.symbol AND q.quote_ts < s.accepted
  QUALIFY row_number() OVER (PARTITION BY s.symbol, s.fiscal_date ORDER BY q.quote_ts DESC, q.quote_id) = 1
),
a AS (
  SELECT s.symbol, s.fiscal_date, q.quote_ts AS after_ts, q.close AS close_after FROM s JOIN q ON q.company = s.symbol AND q.quote_ts >= s.accepted
  QUALIFY row_number() OVER (PARTITION BY s.symbol, s.fiscal_date ORDER BY q.quote_ts, q.quote_id) = 1
)
SELECT symbol, fiscal_date, accepted, before_ts, close_before, after_ts, close_after,
       CASE WHEN close_before <> 0 THEN (close_after - close_before) / close_before * 100 END AS change_pct,
       CASE WHEN eps <> 0 THEN close_after / eps END AS pe_ratio
FROM s LEFT JOIN b USING (symbol, fiscal_date) LEFT JOIN a USING (symbol, fiscal_date)
"""

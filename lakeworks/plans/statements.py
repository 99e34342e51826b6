"""Jobs over the vendor API responses: outcome labels, landing of statements,
cleaning, flattening and the financial summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.scalar import normalize_symbol, parse_date
from lakeworks.operators.aggregates import latest_per_key
from lakeworks.operators.cleaning import classify_payloads, parse_whole_json
from lakeworks.operators.flatten import flatten
from lakeworks.operators.joins import join_prices
from lakeworks.plans.prices import dedupe_bars, roll_up_years
from lakeworks.session import writer_tasks, zone_path
from lakeworks.sources.files import land_snapshot, publish
from lakeworks.sources.tables import read_table

# Declared schema of one statement element of a response body.
STATEMENT_SCHEMA = (
    "symbol string, date string, year string, period string, revenue long, net_income long, "
    "eps double, currency string, filing struct<filed:string,accepted:string,url:string>, "
    "segments array<struct<name:string,revenue:long>>, notes string"
)
RESPONSES_PER_FILE = 100_000
LANDED_ORDER = [
    "response_id",
    "ingest_date",
    "requested_at",
    "element_pos",
    "symbol",
    "date",
    "year",
    "period",
    "revenue",
    "net_income",
    "eps",
    "currency",
    "filing",
    "segments",
    "notes",
]

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _field(v: Column, path: str, kind: str) -> Column:
    """Read ``path`` of a JSON object variant only when its JSON type matches ``kind``."""
    t = _kind(v, path)
    if kind == "string":
        ok = t == "STRING"
        return F.when(ok, F.try_variant_get(v, path, "string"))
    if kind == "long":
        return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))
    if kind == "double":
        ok = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(ok, F.try_variant_get(v, path, "double"))
    raise ValueError(kind)


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def statement_struct(e: Column) -> Column:
    """Typed statement fields of one JSON object element; mistyped or absent fields are NULL."""
    filing_v = F.try_variant_get(e, "$.filing", "variant")
    filing = F.when(
        _is_object(filing_v),
        F.struct(
            _field(filing_v, "$.filed", "string").alias("filed"),
            _field(filing_v, "$.accepted", "string").alias("accepted"),
            _field(filing_v, "$.url", "string").alias("url"),
        ),
    )
    seg_v = F.try_variant_get(e, "$.segments", "variant")
    seg_items = F.try_variant_get(seg_v, "$", "array<variant>")
    segments = F.when(
        F.schema_of_variant(seg_v).startswith("ARRAY"),
        F.transform(
            seg_items,
            lambda s: F.when(
                _is_object(s),
                F.struct(_field(s, "$.name", "string").alias("name"), _field(s, "$.revenue", "long").alias("revenue")),
            ),
        ),
    )
    return F.struct(
        _field(e, "$.symbol", "string").alias("symbol"),
        _field(e, "$.date", "string").alias("date"),
        _field(e, "$.Year", "string").alias("year"),
        _field(e, "$.period", "string").alias("period"),
        _field(e, "$.revenue", "long").alias("revenue"),
        _field(e, "$.netIncome", "long").alias("net_income"),
        _field(e, "$.eps", "double").alias("eps"),
        _field(e, "$.currency", "string").alias("currency"),
        filing.alias("filing"),
        segments.alias("segments"),
        _field(e, "$.notes", "string").alias("notes"),
    ).cast(f"struct<{STATEMENT_SCHEMA}>")


def parse_statements(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "ingest_date", "requested_at")) -> DataFrame:
    """One row per JSON-object element of a status-200 body that is a JSON array.

    The columns ``keep`` of the response come first, then ``element_pos`` (from 0).
    The body is parsed once into a variant; each element's fields are read by
    name with their JSON types checked, so a value of another type is NULL
    rather than coerced.  Row-wise only, no shuffle.
    """
    body = parse_whole_json(F.col("body"))
    arrays = responses.where(F.col("http_status") == 200).select(*keep, F.try_variant_get(body, "$", "array<variant>").alias("_items"))
    elements = arrays.select(*keep, F.posexplode("_items").alias("element_pos", "_e")).where(_is_object(F.col("_e")))
    typed = elements.select(*keep, F.col("element_pos").cast("int").alias("element_pos"), statement_struct(F.col("_e")).alias("_s"))
    return typed.select(*keep, "element_pos", "_s.*")


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Label every API response with its outcome and statement count."""
    responses = read_table(spark, root, "api_responses")
    return classify_payloads(responses).select(
        "response_id", "symbol", "ingest_date", "http_status", "outcome", "n_statements"
    )


def land_statements(spark: SparkSession, responses: DataFrame, path: str, run_date: dt.date | str | None = None) -> None:
    """Write parsed statements to the raw zone, partitioned by ``ingest_date``.

    Dynamic partition overwrite replaces exactly the days present in
    ``responses``, so landing a day again is idempotent and other days stay.  A day
    without usable statements (also ``run_date`` without any response) ends up empty.
    Responses are dealt to writer tasks by day, and those of a large day to one task
    for every ``RESPONSES_PER_FILE`` of them, so no day waits for a single task.
    """
    files = F.ceil(F.count(F.lit(1)) / RESPONSES_PER_FILE).alias("_files")
    days = responses.groupBy(F.col("ingest_date").alias("_day")).agg(files)
    part = F.pmod(F.xxhash64("response_id"), F.col("_files"))
    dealt = responses.join(days, F.col("ingest_date").eqNullSafe(F.col("_day")))
    parsed = parse_statements(dealt.repartition(writer_tasks(spark), "ingest_date", part))
    (
        parsed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(path)
    )
    usable = parse_statements(responses).select("ingest_date").distinct()
    unusable = responses.select("ingest_date").dropna().distinct().join(usable, "ingest_date", "left_anti")
    empty = {str(row[0]) for row in unusable.collect()} | ({str(run_date)} if run_date is not None and usable.isEmpty() else set())
    for day in sorted(empty):
        land_snapshot(parsed.limit(0), path, day)


def land_statement_drops(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, lake: str | None = None
) -> DataFrame:
    """Parse each daily API drop into raw statement rows, landed by ingest date.

    With ``run_date`` only that day's drop is landed (replacing that day);
    without it every drop in the table is landed.  Returns the landed rows of
    the days processed.
    """
    responses = read_table(spark, root, "api_responses")
    if run_date is not None:
        responses = responses.where(F.col("ingest_date") == F.lit(str(run_date)).cast("date"))
    path = zone_path(spark, "raw", "statements", lake)
    land_statements(spark, responses, path, run_date)
    landed = spark.read.parquet(path)
    if run_date is not None:
        landed = landed.where(F.col("ingest_date") == F.lit(str(run_date)).cast("date"))
    else:
        days = responses.select("ingest_date").distinct()
        landed = landed.join(days, on="ingest_date", how="left_semi")
    return landed.select(*LANDED_ORDER)


CLEAN_ORDER = [
    "symbol",
    "fiscal_date",
    "calendar_year",
    "period",
    "revenue",
    "net_income",
    "eps",
    "currency",
    "filing",
    "segments",
    "requested_at",
    "response_id",
]


def clean_statement_rows(landed: DataFrame) -> DataFrame:
    """One current statement per (symbol, fiscal period end).

    Symbols are trimmed and upper-cased, fiscal dates parsed only as
    ``YYYY-MM-DD``; rows lacking either are dropped.  The latest request wins,
    then the larger response id, then the earlier array position, chosen by a
    partially aggregated ``max(struct)``.
    """
    typed = landed.select(
        normalize_symbol("symbol").alias("symbol"),
        parse_date("date").alias("fiscal_date"),
        F.when(F.col("year").rlike(r"^-?[0-9]+$"), F.col("year").try_cast("int")).alias("calendar_year"),
        "period",
        "revenue",
        "net_income",
        "eps",
        "currency",
        "filing",
        "segments",
        "requested_at",
        "response_id",
        "element_pos",
    ).where(F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("fiscal_date").isNotNull())
    payload = [c for c in CLEAN_ORDER if c not in ("symbol", "fiscal_date")]
    best = latest_per_key(
        typed,
        keys=["symbol", "fiscal_date"],
        order=[F.col("requested_at"), F.col("response_id"), -F.col("element_pos")],
        payload=payload,
    )
    return best.select(*CLEAN_ORDER)


def clean_statements(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Normalize landed statements and keep one current row per company and period end.

    Written to the transformation zone and returned from there.
    """
    path = zone_path(spark, "transformation", "statements", lake)
    return publish(clean_statement_rows(parse_statements(read_table(spark, root, "api_responses"))), path)


def flatten_statements(spark: SparkSession, root: str) -> DataFrame:
    """Flatten clean statements: filing fields become columns, segments become rows."""
    clean = clean_statement_rows(parse_statements(read_table(spark, root, "api_responses")))
    return flatten(clean)


SUMMARY_ORDER = [
    "symbol",
    "fiscal_date",
    "calendar_year",
    "revenue",
    "net_income",
    "eps",
    "currency",
    "filing_filed",
    "filing_accepted",
    "filing_url",
    "segments_name",
    "segments_revenue",
    "open",
    "close",
    "volume",
    "pe_ratio",
]


def build_summary(clean: DataFrame, yearly: DataFrame) -> DataFrame:
    """Flattened statements (one row kept for statements without segments) joined
    to yearly prices on symbol and calendar year, with price to earnings."""
    flat = flatten(clean, keep_empty=True)
    prices = yearly.select("company", "year", "open", "close", "volume")
    joined = join_prices(flat, prices, ["symbol", "calendar_year"], ["company", "year"])
    pe = F.try_divide(F.col("close"), F.col("eps"))
    return joined.withColumn("pe_ratio", F.when(F.col("eps") != 0, pe)).select(*SUMMARY_ORDER)


def financial_summary(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Flattened clean statements joined to yearly prices, with the price/earnings ratio.

    Written to the production zone and returned from there.
    """
    clean = clean_statement_rows(parse_statements(read_table(spark, root, "api_responses")))
    yearly = roll_up_years(dedupe_bars(read_table(spark, root, "quotes")))
    path = zone_path(spark, "production", "financial_summary", lake)
    return publish(build_summary(clean, yearly), path)


CLASSIFY_RESPONSES_SQL = """
WITH t AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                 WHEN body IS NULL OR trim(body) = '' OR NOT json_valid(trim(body)) THEN 'bad_json'
                 WHEN json_type(trim(body)) <> 'ARRAY' THEN 'not_a_list'
                 WHEN json_array_length(trim(body)) = 0 THEN 'empty' ELSE 'ok' END AS outcome
  FROM api_responses
)
SELECT response_id, symbol, ingest_date, http_status, outcome,
       CASE WHEN outcome IN ('ok', 'empty') THEN CAST(json_array_length(trim(body)) AS INTEGER) END AS n_statements
FROM t
"""


def _text(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN {doc} ->> '{path}' END"


def _integer(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST({doc} ->> '{path}' AS BIGINT) END"


CURRENT_STATEMENTS_SQL = f"""
r AS (
  SELECT response_id, ingest_date, requested_at, trim(body) AS body FROM api_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(trim(body)) AND json_type(trim(body)) = 'ARRAY'
),
e AS (
  SELECT r.response_id, r.ingest_date, r.requested_at, CAST(k.key AS INTEGER) AS element_pos, k.value AS e
  FROM r, json_each(r.body) k WHERE json_type(k.value) = 'OBJECT'
),
l AS (
  SELECT response_id, ingest_date, requested_at, element_pos,
         {_text('e', '$.symbol')} AS symbol, {_text('e', '$.date')} AS date, {_text('e', '$.Year')} AS year,
         {_text('e', '$.period')} AS period, {_integer('e', '$.revenue')} AS revenue,
         {_integer('e', '$.netIncome')} AS net_income,
         CASE WHEN json_type(e, '$.eps') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e ->> '$.eps' AS DOUBLE) END AS eps,
         {_text('e', '$.currency')} AS currency,
         CASE WHEN json_type(e, '$.filing') = 'OBJECT' THEN e -> '$.filing' END AS filing,
         CASE WHEN json_type(e, '$.segments') = 'ARRAY' THEN e -> '$.segments' END AS segments
  FROM e
),
c AS (
  SELECT upper(trim(symbol)) AS symbol,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END
           AS fiscal_date,
         CASE WHEN regexp_full_match(year, '-?[0-9]+') THEN try_cast(year AS INTEGER) END AS calendar_year,
         period, revenue, net_income, eps, currency, filing, segments, requested_at, response_id, element_pos
  FROM l
),
cur AS (
  SELECT * FROM c WHERE symbol IS NOT NULL AND symbol <> '' AND fiscal_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_date ORDER BY requested_at DESC, response_id DESC, element_pos) = 1
),
f AS (
  SELECT *, {_text('filing', '$.filed')} AS filing_filed, {_text('filing', '$.accepted')} AS filing_accepted,
            {_text('filing', '$.url')} AS filing_url
  FROM cur
)
"""

FLATTEN_STATEMENTS_SQL = f"""
WITH {CURRENT_STATEMENTS_SQL},
s AS (SELECT f.*, k.value AS seg FROM f, json_each(f.segments) k)
SELECT symbol, fiscal_date, calendar_year, period, revenue, net_income, eps, currency, requested_at, response_id,
       filing_filed, filing_accepted, filing_url, {_text('seg', '$.name')} AS segments_name,
       {_integer('seg', '$.revenue')} AS segments_revenue
FROM s
"""


def _financial_summary_sql() -> str:
    from lakeworks.plans.prices import YEARLY_PRICES_SQL

    return f"""
WITH {CURRENT_STATEMENTS_SQL},
s AS (
  SELECT f.*, k.value AS seg FROM f, json_each(f.segments) k
  UNION ALL
  SELECT f.*, NULL AS seg FROM f WHERE segments IS NULL OR json_array_length(segments) = 0
),
p AS ({YEARLY_PRICES_SQL})
SELECT s.symbol, s.fiscal_date, s.calendar_year, s.revenue, s.net_income, s.eps, s.currency,
       s.filing_filed, s.filing_accepted, s.filing_url, {_text('s.seg', '$.name')} AS segments_name,
       {_integer('s.seg', '$.revenue')} AS segments_revenue, p.open, p.close, p.volume,
       CASE WHEN s.eps IS NULL OR s.eps = 0 OR p.close IS NULL THEN NULL ELSE p.close / s.eps END AS pe_ratio
FROM s LEFT JOIN p ON p.company = s.symbol AND p.year = s.calendar_year
"""


FINANCIAL_SUMMARY_SQL = _financial_summary_sql()


def pe_ratio_by_sector(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Price to earnings per sector and fiscal year: statements counted and the
    25th, 50th and 75th percentiles of the ratio.

    One ratio per current statement (segments are not repeated): the close of
    the statement's calendar year over its earnings per share, for statements
    with a price and non-zero earnings.  Percentiles are ``percentile_approx``
    sketches, which merge map-side with bounded memory however large a sector
    is; with fewer values per group than ``accuracy`` they are exact.
    """
    clean = clean_statement_rows(parse_statements(read_table(spark, root, "api_responses")))
    yearly = roll_up_years(dedupe_bars(read_table(spark, root, "quotes"))).select("company", "year", "close")
    priced = join_prices(clean.select("symbol", "calendar_year", "eps"), yearly, ["symbol", "calendar_year"], ["company", "year"])
    ratios = priced.where(F.col("eps") != 0).select(
        "symbol", "calendar_year", F.try_divide(F.col("close"), F.col("eps")).alias("pe")
    ).where(F.col("pe").isNotNull())
    sectors = read_table(spark, root, "companies").select(F.col("ticker").alias("symbol"), "sector_name")
    joined = ratios.join(sectors, on="symbol", how="inner").where(F.col("sector_name").isNotNull())
    q = F.percentile_approx("pe", [0.25, 0.5, 0.75], accuracy)
    agg = joined.groupBy("sector_name", "calendar_year").agg(F.count(F.lit(1)).alias("n_statements"), q.alias("_q"))
    return agg.select(
        "sector_name",
        "calendar_year",
        "n_statements",
        F.col("_q")[0].alias("pe_p25"),
        F.col("_q")[1].alias("pe_median"),
        F.col("_q")[2].alias("pe_p75"),
    )

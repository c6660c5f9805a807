"""Cleaning: raw funding records to leads.

Steps run in a fixed order: amounts, dates, sectors, cities, defaults, de-duplication,
recency and ids. Each is a column expression except de-duplication, which is one
aggregation keyed by (name, date) plus a semi join on the unique ``ingest_seq``, so a
very common name (such as a placeholder) is combined map-side and never lands whole
in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge import rules
from leadforge.functions.amounts import amount_key, usd_millions_of_key
from leadforge.functions.categories import city_of_trimmed, sector_key, sector_of_key
from leadforge.functions.dates import with_published_date
from leadforge.functions.text import empty_to_null, utrim
from leadforge.functions.times import ntz_literal
from leadforge.schemas import LEAD_COLUMNS, RAW_FIELDS
from leadforge.session import checkpointed


def conform_raw(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``ingest_seq``, the nine raw columns in fixed order (absent ones as null strings) and
    any ``keep`` columns. ``ingest_seq`` is any sortable load-order value (a number, or a
    struct such as (run, page, card))."""
    seq = F.col("ingest_seq")
    if dict(df.dtypes).get("ingest_seq") in ("int", "bigint", "string", "double"):
        seq = seq.cast("bigint")
    cols = [seq.alias("ingest_seq")]
    for f in RAW_FIELDS:
        cols.append(F.col(f).cast("string").alias(f) if f in df.columns else F.lit(None).cast("string").alias(f))
    return df.select(*cols, *keep)


def distinct_records(raw: DataFrame, columns: tuple[str, ...] = tuple(RAW_FIELDS)) -> DataFrame:
    """Records shipped twice carry the same ``ingest_seq`` and are whole copies; keep one.

    Only ``columns`` are read and shuffled; the other raw columns are null in the result.
    Copies are equal in every column, so fewer columns give the same rows.
    """
    return conform_raw(conform_raw(raw).select("ingest_seq", *columns).distinct())


def normalize_amounts(df: DataFrame) -> DataFrame:
    """Keep the raw amount text and add ``funding_amount_usd_mn``."""
    return (
        df.withColumn("funding_amount_raw", F.col("funding_amount"))
        .withColumn("_amount_key", amount_key(F.col("funding_amount")))
        .withColumn("funding_amount_usd_mn", usd_millions_of_key(F.col("_amount_key")))
        .drop("_amount_key")
    )


def normalize_dates(df: DataFrame, as_of: _dt.date) -> DataFrame:
    """Parse ``date_published``; failures become ``as_of`` with ``date_was_estimated``."""
    return with_published_date(df, "date_published", as_of)


def normalize_sectors(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_sector_key", sector_key(F.col("sector")))
        .withColumn("sector", sector_of_key(F.col("_sector_key")))
        .drop("_sector_key")
    )


def normalize_cities(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_city_trim", utrim(F.col("city")))
        .withColumn("city", city_of_trimmed(F.col("_city_trim")))
        .drop("_city_trim")
    )


_FILL = {
    "investor_names": rules.DEFAULT_INVESTORS,
    "city": rules.DEFAULT_CITY,
    "funding_round": rules.DEFAULT_ROUND,
    "startup_name": rules.DEFAULT_NAME,
}


def fill_missing(df: DataFrame) -> DataFrame:
    """Empty strings become null in every text column, then the four defaults fill nulls."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype == "string":
            c = empty_to_null(c)
            if name in _FILL:
                c = F.coalesce(c, F.lit(_FILL[name]))
        cols.append(c.alias(name))
    return df.select(*cols)


def first_per_key(df: DataFrame, keys: list[str], order_col: str = "ingest_seq") -> DataFrame:
    """One (key..., first order value) row per key; an aggregation with map-side combine."""
    return df.groupBy(*keys).agg(F.min(order_col).alias("kept_seq"))


def keep_first(df: DataFrame, keys, order_col: str = "ingest_seq", count_col: str | None = None) -> DataFrame:
    """The first row (lowest ``order_col``) of every key, in one aggregation.

    ``min_by`` over the whole row is combined map-side, so a key holding a large share of
    the rows is reduced in every task before the shuffle and never gathered whole. With
    ``count_col`` the number of rows per key is kept too.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*others), F.col(order_col)).alias("_first")]
    if count_col:
        aggs.append(F.count("*").alias(count_col))
    firsts = df.groupBy(*keys).agg(*aggs)
    extra = [count_col] if count_col else []
    return firsts.select(*keys, "_first.*", *extra).select(*df.columns, *extra)


def deduplicate(df: DataFrame, keys=("startup_name", "date_published")) -> DataFrame:
    """Keep the first record (lowest ``ingest_seq``) per exact key."""
    return keep_first(df, keys)


def add_features(df: DataFrame, as_of: _dt.date, run_ts: _dt.datetime) -> DataFrame:
    """Recency in days (999 when unknown), scrape time, zero score, Unknown priority."""
    return (
        df.withColumn(
            "days_since_funding",
            F.coalesce(F.datediff(F.lit(as_of), F.col("date_published")), F.lit(999)).cast("int"),
        )
        .withColumn("scraped_at", ntz_literal(run_ts))
        .withColumn("lead_score", F.lit(0).cast("int"))
        .withColumn("lead_priority", F.lit("Unknown"))
    )


def lead_id(name: Column, published: Column, url: Column) -> Column:
    """Stable id: SHA-256 hex of 'name|yyyy-MM-dd|url' (empty text for a null URL)."""
    text = F.concat_ws(
        "|",
        F.coalesce(name, F.lit("")),
        F.coalesce(F.date_format(published, "yyyy-MM-dd"), F.lit("")),
        F.coalesce(url, F.lit("")),
    )
    return F.sha2(text, 256)


def assign_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("id", lead_id(F.col("startup_name"), F.col("date_published"), F.col("article_url")))


def normalize(df: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per-row steps before de-duplication (amounts, dates, sectors, cities, defaults)."""
    return (
        df.transform(normalize_amounts)
        .transform(lambda d: normalize_dates(d, as_of))
        .transform(normalize_sectors)
        .transform(normalize_cities)
        .drop("funding_amount")
        .transform(fill_missing)
    )


def clean_records(
    raw: DataFrame,
    as_of: _dt.date,
    run_ts: _dt.datetime,
    dedup_keys=("startup_name", "date_published"),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Raw records (already once per ``ingest_seq``) to lead rows, keeping ``ingest_seq``
    and the ``keep`` columns (add a batch column to ``dedup_keys`` to clean batches apart)."""
    normalized = normalize(conform_raw(raw, keep), as_of)
    kept = deduplicate(normalized, dedup_keys)
    return kept.transform(lambda d: add_features(d, as_of, run_ts)).transform(assign_ids)


def clean_leads(raw: DataFrame, as_of: _dt.date, run_ts: _dt.datetime) -> DataFrame:
    """The whole cleaning run: distinct records in, the 16 lead columns out."""
    return clean_records(distinct_records(raw), as_of, run_ts).select(*LEAD_COLUMNS)


def cleaning_summary(raw: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows loaded, duplicates dropped, rows kept, amounts parsed and dates estimated,
    from one aggregation of the kept rows that also counts each key's rows."""
    needed = ("startup_name", "date_published", "funding_amount")
    normalized = normalize(distinct_records(raw, needed), as_of).select(
        "ingest_seq", "startup_name", "date_published", "funding_amount_usd_mn", "date_was_estimated"
    )
    kept = keep_first(normalized, ["startup_name", "date_published"], count_col="_rows")
    return kept.agg(
        F.sum("_rows").alias("rows_loaded"),
        (F.sum("_rows") - F.count("*")).alias("duplicates_dropped"),
        F.count("*").alias("rows_kept"),
        F.count("funding_amount_usd_mn").alias("amounts_parsed"),
        F.count_if(F.col("date_was_estimated")).alias("dates_estimated"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
               ["rows_loaded", "duplicates_dropped", "rows_kept", "amounts_parsed", "dates_estimated"]])


def summary_of(leads: DataFrame, rows_loaded: int) -> DataFrame:
    """The same counts from leads already cleaned out of ``rows_loaded`` distinct records."""
    return leads.agg(
        F.lit(rows_loaded).alias("rows_loaded"),
        (F.lit(rows_loaded) - F.count("*")).alias("duplicates_dropped"),
        F.count("*").alias("rows_kept"),
        F.count("funding_amount_usd_mn").alias("amounts_parsed"),
        F.count_if("date_was_estimated").alias("dates_estimated"),
    )


def duplicate_audit(raw: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every record dropped by de-duplication, with the record kept in its place.

    The kept record of every key comes from one map-side-combined aggregation; rows are
    matched to it with a join that broadcasts the (bounded) hot keys, so a placeholder name
    shared by many records is not gathered into one task.
    """
    from leadforge.operators.skew import hot_keys, join_per_key

    keys = ["startup_name", "date_published"]
    normalized = normalize(distinct_records(raw, (*keys, "article_url")), as_of).select(*keys, "ingest_seq", "article_url")
    firsts = keep_first(normalized, keys, count_col="_rows").select(
        *keys, F.col("ingest_seq").alias("kept_seq"), F.col("article_url").alias("kept_url"), "_rows"
    ).transform(checkpointed)
    hot = hot_keys(firsts, keys, "_rows")
    joined = join_per_key(normalized, firsts.drop("_rows"), keys, hot)
    dropped = joined.filter(F.col("ingest_seq") != F.col("kept_seq"))
    return dropped.select(
        F.col("ingest_seq").alias("dropped_seq"),
        "kept_seq",
        "startup_name",
        "date_published",
        F.coalesce(F.col("article_url") == F.col("kept_url"), F.lit(False)).alias("same_url"),
    )


# ---- Expected-result SQL (DuckDB) over a view named raw_records --------------------------------

_SQL_WS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_collapse(x: str) -> str:
    return _sql_trim(f"regexp_replace({x}, '{_SQL_WS}+', ' ', 'g')")


_SQL_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"
_SQL_ABBR = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_D = "(3[01]|[12][0-9]|0[1-9]|[1-9])"
_M = "(1[0-2]|0[1-9]|[1-9])"
_T = "(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):(6[01]|[0-5][0-9]|[0-9])"


def _sql_date_option(pattern: str, y: int, m: int, d: int, month_list: str | None) -> str:
    mon = f"regexp_extract(s, '{pattern}', {m})"
    if month_list:
        mon = f"list_position({month_list}, lower({mon}))::VARCHAR"
    text = (
        f"regexp_extract(s, '{pattern}', {y}) || '-' || lpad({mon}, 2, '0') || '-' || "
        f"lpad(regexp_extract(s, '{pattern}', {d}), 2, '0')"
    )
    return f"CASE WHEN regexp_full_match(s, '{pattern}') THEN TRY_CAST({text} AS DATE) END"


_SQL_DATE = "coalesce(" + ", ".join(
    [
        _sql_date_option(f"(?i)([0-9]{{4}})-{_M}-{_D}T{_T}((?-i:Z)|[+-][0-9][0-9]:?[0-5][0-9])", 1, 2, 3, None),
        _sql_date_option(f"(?i)([0-9]{{4}})-{_M}-{_D}T{_T}", 1, 2, 3, None),
        _sql_date_option(f"([0-9]{{4}})-{_M}-{_D}", 1, 2, 3, None),
        _sql_date_option(f"(?i)([a-z]+) {_D}, ([0-9]{{4}})", 3, 1, 2, _SQL_MONTHS),
        _sql_date_option(f"(?i)([a-z]+) {_D}, ([0-9]{{4}})", 3, 1, 2, _SQL_ABBR),
        _sql_date_option(f"(?i){_D} ([a-z]+) ([0-9]{{4}})", 3, 2, 1, _SQL_MONTHS),
        _sql_date_option(f"(?i){_D} ([a-z]+) ([0-9]{{4}})", 3, 2, 1, _SQL_ABBR),
        _sql_date_option(f"{_D}/{_M}/([0-9]{{4}})", 3, 2, 1, None),
        _sql_date_option(f"{_M}/{_D}/([0-9]{{4}})", 3, 1, 2, None),
    ]
) + ")"

_AMT = "replace(lower(" + _sql_trim("funding_amount") + "), ',', '')"
_SQL_SECTOR = "CASE WHEN sec IS NULL OR sec = '' THEN 'Other' " + " ".join(
    f"WHEN contains(sec, '{k}') THEN '{cat}'" for cat, keys in rules.SECTOR_KEYS for k in keys
) + " ELSE 'Other' END"
_SQL_CITY = (
    "CASE WHEN cty IS NULL OR cty = '' THEN 'Unknown' "
    + " ".join(f"WHEN cty = '{k}' THEN '{v}'" for k, v in rules.CITY_ALIASES.items())
    + " ELSE cty END"
)

_SQL_NUMBER = "TRY_CAST(nullif(regexp_extract(amt, '[0-9.]*[0-9][0-9.]*', 0), '') AS DECIMAL(30,10))"
_SQL_DOLLAR = "(contains(amt, '$') OR contains(amt, 'usd'))"
_SQL_RUPEE = "(contains(amt, '₹') OR contains(amt, 'inr') OR contains(amt, 'rs'))"
_SQL_USD = """round(CASE WHEN amt IS NULL OR amt IN ('', 'undisclosed', 'not disclosed', 'n/a', 'na') THEN NULL
                   WHEN dollar AND (contains(amt, 'bn') OR contains(amt, 'billion')) THEN v * 1000
                   WHEN dollar THEN v
                   WHEN rupee AND contains(amt, 'cr') THEN v * 0.12
                   WHEN rupee AND contains(amt, 'lakh') THEN NULL
                   WHEN rupee THEN v * 0.12 END, 2)::DOUBLE"""


def cleaning_ctes(records: str = "raw_records", missing_date: str = "DATE '2024-06-30'") -> str:
    """The cleaning steps as common table expressions over ``records``; ``missing_date`` may
    use a column of it named ``loaded_at``."""
    loaded = "loaded_at, " if "loaded_at" in missing_date else ""
    return f"""
r AS (SELECT DISTINCT {loaded}ingest_seq, startup_name, funding_amount, funding_round, sector, investor_names, city,
             date_published, article_url, source FROM {records}),
a AS (SELECT *, {_AMT} AS amt, {_sql_collapse('date_published')} AS s,
             lower({_sql_trim('sector')}) AS sec, {_sql_trim('city')} AS cty FROM r),
b AS (SELECT *, {_SQL_NUMBER} AS v, {_SQL_DOLLAR} AS dollar, {_SQL_RUPEE} AS rupee, {_SQL_DATE} AS parsed FROM a),
n AS (SELECT ingest_seq,
        nullif(funding_amount, '') AS funding_amount_raw,
        {_SQL_USD} AS funding_amount_usd_mn,
        coalesce(parsed, {missing_date}) AS date_published,
        parsed IS NULL AS date_was_estimated,
        {_SQL_SECTOR} AS sector,
        {_SQL_CITY} AS city,
        coalesce(nullif(startup_name, ''), 'Unknown Startup') AS startup_name,
        coalesce(nullif(funding_round, ''), 'Undisclosed') AS funding_round,
        coalesce(nullif(investor_names, ''), 'Unknown') AS investor_names,
        nullif(article_url, '') AS article_url,
        nullif(source, '') AS source,
        funding_amount AS amount_text
      FROM b),
k AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY startup_name, date_published ORDER BY ingest_seq) = 1),
c AS (SELECT *, sha256(startup_name || '|' || strftime(date_published, '%Y-%m-%d') || '|' || coalesce(article_url, ''))
             AS id,
             coalesce(date_diff('day', date_published, DATE '2024-06-30'), 999)::INT AS days_since_funding
      FROM k)
"""


NORMALIZED_SQL_CTE = cleaning_ctes()

NORMALIZE_AMOUNTS_SQL = (
    f"WITH {NORMALIZED_SQL_CTE} SELECT ingest_seq, amount_text AS funding_amount_raw, funding_amount_usd_mn FROM n"
)
NORMALIZE_DATES_SQL = f"WITH {NORMALIZED_SQL_CTE} SELECT ingest_seq, date_published, date_was_estimated FROM n"
NORMALIZE_SECTORS_SQL = f"WITH {NORMALIZED_SQL_CTE} SELECT ingest_seq, sector FROM n"
NORMALIZE_CITIES_SQL = f"WITH {NORMALIZED_SQL_CTE} SELECT ingest_seq, city FROM n"
FILL_MISSING_SQL = """
SELECT DISTINCT ingest_seq,
  coalesce(nullif(startup_name, ''), 'Unknown Startup') AS startup_name, nullif(funding_amount, '') AS funding_amount,
  coalesce(nullif(funding_round, ''), 'Undisclosed') AS funding_round, nullif(sector, '') AS sector,
  coalesce(nullif(investor_names, ''), 'Unknown') AS investor_names, coalesce(nullif(city, ''), 'Unknown') AS city,
  nullif(date_published, '') AS date_published, nullif(article_url, '') AS article_url, nullif(source, '') AS source
FROM raw_records
"""
DEDUPLICATE_SQL = f"WITH {NORMALIZED_SQL_CTE} SELECT ingest_seq, startup_name, date_published FROM k"
ASSIGN_IDS_SQL = f"WITH {NORMALIZED_SQL_CTE} SELECT ingest_seq, id FROM c"
ADD_FEATURES_SQL = f"""WITH {NORMALIZED_SQL_CTE}
SELECT ingest_seq, days_since_funding, TIMESTAMP '2024-06-30 00:00:00' AS scraped_at, 0::INT AS lead_score,
       'Unknown' AS lead_priority FROM c"""
RAW_TO_CLEAN_LEADS_SQL = f"""WITH {NORMALIZED_SQL_CTE}
SELECT id, startup_name, funding_amount_raw, funding_amount_usd_mn, funding_round, sector, investor_names, city,
       date_published, days_since_funding, date_was_estimated, article_url, source, 0::INT AS lead_score,
       'Unknown' AS lead_priority, TIMESTAMP '2024-06-30 00:00:00' AS scraped_at FROM c"""
CLEANING_SUMMARY_SQL = f"""WITH {NORMALIZED_SQL_CTE}
SELECT (SELECT count(*) FROM n)::BIGINT AS rows_loaded,
       ((SELECT count(*) FROM n) - (SELECT count(*) FROM k))::BIGINT AS duplicates_dropped,
       (SELECT count(*) FROM k)::BIGINT AS rows_kept,
       (SELECT count(funding_amount_usd_mn) FROM k)::BIGINT AS amounts_parsed,
       (SELECT count(*) FILTER (WHERE date_was_estimated) FROM k)::BIGINT AS dates_estimated"""
DUPLICATE_AUDIT_SQL = f"""WITH {NORMALIZED_SQL_CTE},
f AS (SELECT *, first_value(ingest_seq) OVER w AS kept_seq, first_value(article_url) OVER w AS kept_url FROM n
      WINDOW w AS (PARTITION BY startup_name, date_published ORDER BY ingest_seq))
SELECT ingest_seq AS dropped_seq, kept_seq, startup_name, date_published,
       coalesce(article_url = kept_url, false) AS same_url FROM f WHERE ingest_seq <> kept_seq"""

DATA_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT ingest_seq, batch_id, startup_name, funding_amount, date_published, article_url, source
           FROM raw_records),
a AS (SELECT *, {_AMT} AS amt, {_sql_collapse('date_published')} AS s FROM r),
b AS (SELECT *, {_SQL_NUMBER} AS v, {_SQL_DOLLAR} AS dollar, {_SQL_RUPEE} AS rupee, {_SQL_DATE} AS parsed FROM a),
q AS (SELECT *, {_SQL_USD} AS usd FROM b)
SELECT batch_id, source, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE startup_name IS NULL OR {_sql_trim('startup_name')} = '')::BIGINT AS missing_startup_name,
  count(*) FILTER (WHERE funding_amount IS NULL OR {_sql_trim('funding_amount')} = '')::BIGINT AS missing_funding_amount,
  count(*) FILTER (WHERE date_published IS NULL OR {_sql_trim('date_published')} = '')::BIGINT AS missing_date_published,
  count(*) FILTER (WHERE article_url IS NULL OR {_sql_trim('article_url')} = '')::BIGINT AS missing_article_url,
  count(*) FILTER (WHERE article_url IN (SELECT base_url FROM news_sources))::BIGINT AS fallback_url,
  count(*) FILTER (WHERE usd IS NULL)::BIGINT AS amount_unparsed,
  count(*) FILTER (WHERE parsed IS NULL)::BIGINT AS date_estimated
FROM q GROUP BY batch_id, source"""

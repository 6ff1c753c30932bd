"""Statistics jobs over the delivered daily bars.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame. Symbols are compared exactly as stored, and every
delivered row counts (re-deliveries and revisions included), as the
analysis of raw deliveries requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import pairs, series, stats
from tickframe.session import stored
from tickframe.sources.tables import daily_bars


def _bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return daily_bars(spark, data_dir, ["sym", *columns])


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: row count; min, max and mean of close and of volume."""
    return stats.summary_stats(_bars(spark, data_dir, "close", "volume"))


def median_iqr_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: exact upper median and IQR of close, by position."""
    return stats.median_iqr(_bars(spark, data_dir, "close"), "close")


def median_iqr_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: exact upper median and IQR of volume, by position."""
    return stats.median_iqr(_bars(spark, data_dir, "volume"), "volume")


def approx_median_iqr_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: sketch-based median and IQR of close (rank error <= m / 10000)."""
    return stats.approx_median_iqr(_bars(spark, data_dir, "close"), "close")


def approx_median_iqr_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: sketch-based median and IQR of volume (rank error <= m / 10000)."""
    return stats.approx_median_iqr(_bars(spark, data_dir, "volume"), "volume")


def mode_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: most frequent close (smallest on ties) and its count."""
    return stats.mode(_bars(spark, data_dir, "close"), "close")


def mode_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: most frequent volume (smallest on ties) and its count."""
    return stats.mode(_bars(spark, data_dir, "volume"), "volume")


def variance_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: sample variance and SD of close and of volume."""
    return stats.variance_sd(_bars(spark, data_dir, "close", "volume"))


def variance_sd_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: the legacy report variance, population variance minus one, and its root."""
    return stats.variance_sd(_bars(spark, data_dir, "close", "volume"), literal=True)


def histogram_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: close counts in 20 equal-width right-closed buckets."""
    return stats.histogram(_bars(spark, data_dir, "close"), "close")


def histogram_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: volume counts in 20 equal-width right-closed buckets."""
    return stats.histogram(_bars(spark, data_dir, "volume"), "volume")


def kurtosis_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: bias-corrected sample excess kurtosis of close."""
    return stats.kurtosis(_bars(spark, data_dir, "close"), "close")


def kurtosis_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: bias-corrected sample excess kurtosis of volume."""
    return stats.kurtosis(_bars(spark, data_dir, "volume"), "volume")


def kurtosis_price_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: kurtosis of close against the legacy report deviation sqrt(var_pop - 1)."""
    return stats.kurtosis(_bars(spark, data_dir, "close"), "close", literal=True)


def kurtosis_volume_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: kurtosis of volume against the legacy report deviation sqrt(var_pop - 1)."""
    return stats.kurtosis(_bars(spark, data_dir, "volume"), "volume", literal=True)


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: mean close of each block of three rows in date order."""
    return series.block_average(_bars(spark, data_dir, "trade_date", "close"), "close")


def moving_average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: mean volume of each block of three rows in date order."""
    return series.block_average(_bars(spark, data_dir, "trade_date", "volume"), "volume")


def sliding_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trailing three-row mean close, from the third row on."""
    return series.sliding_average(_bars(spark, data_dir, "trade_date", "close"), "close")


def symbol_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: every closing-price statistic in one wide row."""
    return stats.symbol_statistics(_bars(spark, data_dir, "close"), "close")


def attach_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null close with its symbol's min, max and mean close."""
    return pairs.attach_stats(_bars(spark, data_dir, "trade_date", "close"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null close with its z-score within its symbol."""
    return pairs.standardize(_bars(spark, data_dir, "trade_date", "close"))


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered symbol pair with both symbols' close means and SDs."""
    return pairs.pair_stats(_bars(spark, data_dir, "close"))


def align_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two closes of different symbols on the same trading date."""
    return pairs.align_pairs(_bars(spark, data_dir, "trade_date", "close"))


def correlation_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of closes for every symbol pair, aligned on date."""
    return pairs.correlation(_bars(spark, data_dir, "trade_date", "close"), "close")


def correlation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of volumes for every symbol pair, aligned on date."""
    return pairs.correlation(_bars(spark, data_dir, "trade_date", "volume"), "volume")


def correlation_price_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy report correlation of closes for every symbol pair."""
    return pairs.correlation(_bars(spark, data_dir, "trade_date", "close"), "close", literal=True)


def correlation_volume_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy report correlation of volumes for every symbol pair."""
    return pairs.correlation(_bars(spark, data_dir, "trade_date", "volume"), "volume", literal=True)


def market_correlation_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of closes for symbol pairs within one market, aligned on date."""
    bars = _bars(spark, data_dir, "market_code", "trade_date", "close")
    return pairs.correlation(bars, "close", group="market_code")


def run_sql_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-null closes per market through two SQL statements in one session."""
    from tickframe.plans.catalog import run_sql
    daily_bars(spark, data_dir).createOrReplaceTempView("daily_bars")
    return run_sql(spark, [
        "CREATE OR REPLACE TEMPORARY VIEW b AS SELECT * FROM daily_bars",
        "SELECT market_code, COUNT(*) AS n_rows, COUNT(close) AS n_close FROM b GROUP BY market_code",
    ])



# -- SQL statements of the same results, for cross-checking with DuckDB over the
# stored tables registered as views under their own names. ---------------------

SUMMARY_SQL = """
SELECT sym, COUNT(*) AS n, MIN(close) AS min_price, MAX(close) AS max_price, AVG(close) AS mean_price,
       MIN(volume) AS min_volume, MAX(volume) AS max_volume, AVG(CAST(volume AS DOUBLE)) AS mean_volume
FROM daily_bars GROUP BY sym
"""


def _median_iqr_sql(column: str) -> str:
    return f"""
WITH v AS (
  SELECT sym, {column} AS x,
         ROW_NUMBER() OVER (PARTITION BY sym ORDER BY {column}) - 1 AS i,
         COUNT(*) OVER (PARTITION BY sym) AS m
  FROM daily_bars WHERE {column} IS NOT NULL)
SELECT sym, MAX(CASE WHEN i = m // 2 THEN x END) AS median,
       MAX(CASE WHEN i = (3 * m) // 4 THEN x END) - MAX(CASE WHEN i = m // 4 THEN x END) AS iqr
FROM v GROUP BY sym
"""


MEDIAN_IQR_PRICE_SQL = _median_iqr_sql("close")
MEDIAN_IQR_VOLUME_SQL = _median_iqr_sql("volume")


def _mode_sql(column: str) -> str:
    return f"""
WITH c AS (SELECT sym, {column} AS x, COUNT(*) AS w FROM daily_bars
           WHERE {column} IS NOT NULL GROUP BY sym, {column}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sym ORDER BY w DESC, x ASC) AS rn FROM c)
SELECT sym, x AS mode, w AS mode_count FROM r WHERE rn = 1
"""


MODE_PRICE_SQL = _mode_sql("close")
MODE_VOLUME_SQL = _mode_sql("volume")

VARIANCE_SD_SQL = """
SELECT sym, VAR_SAMP(close) AS var_price, STDDEV_SAMP(close) AS sd_price,
       VAR_SAMP(CAST(volume AS DOUBLE)) AS var_volume, STDDEV_SAMP(CAST(volume AS DOUBLE)) AS sd_volume
FROM daily_bars GROUP BY sym
"""

VARIANCE_SD_LITERAL_SQL = """
WITH v AS (SELECT sym, VAR_POP(close) - 1 AS vp, VAR_POP(CAST(volume AS DOUBLE)) - 1 AS vv
           FROM daily_bars GROUP BY sym)
SELECT sym, vp AS var_price, CASE WHEN vp < 0 THEN 'NaN'::DOUBLE ELSE SQRT(vp) END AS sd_price,
       vv AS var_volume, CASE WHEN vv < 0 THEN 'NaN'::DOUBLE ELSE SQRT(vv) END AS sd_volume
FROM v
"""


def _histogram_sql(column: str) -> str:
    return f"""
WITH v AS (SELECT sym, CAST({column} AS DOUBLE) AS x FROM daily_bars WHERE {column} IS NOT NULL),
b AS (SELECT sym, MIN(x) AS lo, MAX(x) AS hi FROM v GROUP BY sym)
SELECT v.sym, CAST(CASE WHEN x = lo THEN 1 ELSE CEIL((x - lo) / ((hi - lo) / 20.0)) END AS INTEGER) AS bucket,
       COUNT(*) AS frequency
FROM v JOIN b ON v.sym = b.sym GROUP BY 1, 2
"""


HISTOGRAM_PRICE_SQL = _histogram_sql("close")
HISTOGRAM_VOLUME_SQL = _histogram_sql("volume")


def _kurtosis_sql(column: str, literal: bool) -> str:
    sd = "CASE WHEN s.vp > 1 THEN SQRT(s.vp - 1) END" if literal else "s.sd"
    undefined = "WHEN vp <= 1 THEN 'NaN'::DOUBLE" if literal else "WHEN sd IS NULL OR sd = 0 THEN NULL"
    return f"""
WITH v AS (SELECT sym, CAST({column} AS DOUBLE) AS x FROM daily_bars WHERE {column} IS NOT NULL),
s AS (SELECT sym, COUNT(*) AS n, AVG(x) AS mu, STDDEV_SAMP(x) AS sd, VAR_POP(x) AS vp FROM v GROUP BY sym),
z AS (SELECT v.sym, SUM(POWER((v.x - s.mu) / {sd}, 4)) AS sz4
      FROM v JOIN s ON v.sym = s.sym GROUP BY v.sym)
SELECT s.sym, CASE WHEN n < 4 THEN NULL {undefined}
  ELSE n * (n + 1.0) * sz4 / ((n - 1.0) * (n - 2.0) * (n - 3.0))
       - 3.0 * (n - 1.0) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurtosis
FROM s JOIN z ON s.sym = z.sym
"""


KURTOSIS_PRICE_SQL = _kurtosis_sql("close", False)
KURTOSIS_VOLUME_SQL = _kurtosis_sql("volume", False)
KURTOSIS_PRICE_LITERAL_SQL = _kurtosis_sql("close", True)
KURTOSIS_VOLUME_LITERAL_SQL = _kurtosis_sql("volume", True)


def _numbered_sql(column: str) -> str:
    return f"""
SELECT sym, trade_date, CAST({column} AS DOUBLE) AS x,
       ROW_NUMBER() OVER (PARTITION BY sym ORDER BY trade_date, {column}) AS rn
FROM daily_bars WHERE {column} IS NOT NULL
"""


def _moving_average_sql(column: str) -> str:
    return f"""
WITH r AS ({_numbered_sql(column)})
SELECT sym, CAST((rn - 1) // 3 + 1 AS BIGINT) AS block, arg_max(trade_date, rn) AS trade_date, AVG(x) AS average
FROM r GROUP BY sym, (rn - 1) // 3 + 1 HAVING COUNT(*) = 3
"""


MOVING_AVERAGE_PRICE_SQL = _moving_average_sql("close")
MOVING_AVERAGE_VOLUME_SQL = _moving_average_sql("volume")

SLIDING_AVERAGE_PRICE_SQL = f"""
WITH r AS ({_numbered_sql("close")}),
w AS (SELECT sym, rn, trade_date,
             AVG(x) OVER (PARTITION BY sym ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS average
      FROM r)
SELECT sym, CAST(rn AS BIGINT) AS seq, trade_date, average FROM w WHERE rn >= 3
"""


def _correlation_sql(column: str, group: str | None = None) -> str:
    g = f"a.{group} AS {group}, " if group else ""
    on = f" AND a.{group} = b.{group}" if group else ""
    gb = f"a.{group}, " if group else ""
    cols = f"{group}, " if group else ""
    return f"""
WITH v AS (SELECT {cols}sym, trade_date, CAST({column} AS DOUBLE) AS x FROM daily_bars WHERE {column} IS NOT NULL)
SELECT {g}a.sym AS sym1, b.sym AS sym2, COUNT(*) AS n_shared,
       CASE WHEN VAR_POP(a.x) = 0 OR VAR_POP(b.x) = 0 THEN NULL
            ELSE GREATEST(-1.0, LEAST(1.0, COVAR_POP(a.x, b.x) / SQRT(VAR_POP(a.x) * VAR_POP(b.x)))) END AS pcc
FROM v a JOIN v b ON a.trade_date = b.trade_date AND a.sym < b.sym{on}
GROUP BY {gb}a.sym, b.sym
"""


CORRELATION_PRICE_SQL = _correlation_sql("close")
CORRELATION_VOLUME_SQL = _correlation_sql("volume")
MARKET_CORRELATION_PRICE_SQL = _correlation_sql("close", "market_code")


def _correlation_literal_sql(column: str) -> str:
    return f"""
WITH v AS (SELECT sym, trade_date, CAST({column} AS DOUBLE) AS x FROM daily_bars WHERE {column} IS NOT NULL),
s AS (SELECT sym, AVG(x) AS mu, VAR_POP(x) - 1 AS vl FROM v GROUP BY sym),
t AS (SELECT sym, mu, CASE WHEN vl < 0 THEN 'NaN'::DOUBLE ELSE SQRT(vl) END AS sd FROM s)
SELECT a.sym AS sym1, b.sym AS sym2, COUNT(*) AS n_shared,
       SUM((a.x - sa.mu) * (b.x - sb.sd)) / (ANY_VALUE(sa.sd) * ANY_VALUE(sb.sd) * COUNT(*)) AS pcc
FROM v a JOIN v b ON a.trade_date = b.trade_date AND a.sym < b.sym
JOIN t sa ON sa.sym = a.sym JOIN t sb ON sb.sym = b.sym
GROUP BY a.sym, b.sym
"""


CORRELATION_PRICE_LITERAL_SQL = _correlation_literal_sql("close")
CORRELATION_VOLUME_LITERAL_SQL = _correlation_literal_sql("volume")

ALIGN_PAIRS_SQL = """
WITH v AS (SELECT sym, trade_date, close FROM daily_bars WHERE close IS NOT NULL)
SELECT a.sym AS sym1, b.sym AS sym2, a.trade_date, a.close AS x, b.close AS y
FROM v a JOIN v b ON a.trade_date = b.trade_date AND a.sym < b.sym
"""

ATTACH_STATS_SQL = """
WITH v AS (SELECT sym, trade_date, close FROM daily_bars WHERE close IS NOT NULL),
s AS (SELECT sym, MIN(close) AS min_price, MAX(close) AS max_price, AVG(close) AS mean_price FROM v GROUP BY sym)
SELECT v.sym, v.trade_date, v.close, s.min_price, s.max_price, s.mean_price FROM v JOIN s ON v.sym = s.sym
"""

STANDARDIZE_SQL = """
WITH v AS (SELECT sym, trade_date, close FROM daily_bars WHERE close IS NOT NULL),
s AS (SELECT sym, AVG(close) AS mu, STDDEV_SAMP(close) AS sd FROM v GROUP BY sym)
SELECT v.sym, v.trade_date, v.close, CASE WHEN s.sd > 0 THEN (v.close - s.mu) / s.sd END AS z
FROM v JOIN s ON v.sym = s.sym
"""

PAIR_STATS_SQL = """
WITH s AS (SELECT sym, AVG(close) AS mean, STDDEV_SAMP(close) AS sd FROM daily_bars
           WHERE close IS NOT NULL GROUP BY sym)
SELECT a.sym AS sym1, b.sym AS sym2, a.mean AS mean1, b.mean AS mean2, a.sd AS sd1, b.sd AS sd2
FROM s a CROSS JOIN s b
"""

SYMBOL_STATISTICS_SQL = f"""
WITH base AS (SELECT sym, COUNT(*) AS n, AVG(close) AS mean_price, VAR_SAMP(close) AS var_price,
                     STDDEV_SAMP(close) AS sd_price, COUNT(close) AS m
              FROM daily_bars GROUP BY sym),
med AS ({MEDIAN_IQR_PRICE_SQL}),
mo AS ({MODE_PRICE_SQL}),
ku AS ({KURTOSIS_PRICE_SQL})
SELECT base.sym, n, mean_price, med.median AS median_price, med.iqr AS iqr_price, mo.mode AS mode_price,
       mo.mode_count, var_price, sd_price, ku.kurtosis
FROM base JOIN med ON base.sym = med.sym JOIN mo ON base.sym = mo.sym JOIN ku ON base.sym = ku.sym
WHERE m > 0
"""

RUN_SQL_SQL = """
SELECT market_code, COUNT(*) AS n_rows, COUNT(close) AS n_close FROM daily_bars GROUP BY market_code
"""


# -- Return and rollup jobs over the current bar versions ----------------------

def _current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickframe.operators.bars import latest_bars
    return latest_bars(daily_bars(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month: first open, high, low, last close, total volume, days."""
    from tickframe.operators.bars import monthly_bars as rollup
    return rollup(_current_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: simple return of the current close against the previous day's."""
    return series.simple_returns(_current_bars(spark, data_dir), "close")


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily returns for every symbol pair, aligned on date."""
    from tickframe.operators.bars import latest_closes
    # Closes and returns are each read more than once; stored, they are worked out once.
    closes = stored(latest_closes(daily_bars(spark, data_dir)), "closes")
    returns = stored(series.simple_returns(closes).select("sym", "trade_date", "ret"), "returns")
    return pairs.correlation(returns, "ret")


_CURRENT_BARS_CTE = """
cur AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sym, trade_date ORDER BY received_at DESC,
          feed DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
          high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
          market_code DESC NULLS LAST) AS rn FROM daily_bars) WHERE rn = 1)
"""

MONTHLY_BARS_SQL = f"""
WITH {_CURRENT_BARS_CTE}
SELECT sym, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close, SUM(volume) AS volume,
       COUNT(*) AS n_days
FROM cur GROUP BY 1, 2
"""

_RETURNS_CTE = f"""{_CURRENT_BARS_CTE},
r AS (SELECT sym, trade_date, close, LAG(close) OVER (PARTITION BY sym ORDER BY trade_date, close) AS prev_close
      FROM cur WHERE close IS NOT NULL),
ret AS (SELECT sym, trade_date, close, prev_close,
               CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret
        FROM r WHERE prev_close IS NOT NULL)
"""

DAILY_RETURNS_SQL = f"""
WITH {_RETURNS_CTE}
SELECT * FROM ret
"""

RETURN_CORRELATION_SQL = f"""
WITH {_RETURNS_CTE},
v AS (SELECT sym, trade_date, ret AS x FROM ret WHERE ret IS NOT NULL)
SELECT a.sym AS sym1, b.sym AS sym2, COUNT(*) AS n_shared,
       CASE WHEN VAR_POP(a.x) = 0 OR VAR_POP(b.x) = 0 THEN NULL
            ELSE GREATEST(-1.0, LEAST(1.0, COVAR_POP(a.x, b.x) / SQRT(VAR_POP(a.x) * VAR_POP(b.x)))) END AS pcc
FROM v a JOIN v b ON a.trade_date = b.trade_date AND a.sym < b.sym
GROUP BY a.sym, b.sym
"""

"""Monthly cost pools from the Form 41 fuel (P-12(a)) and expense (P-5.2) extracts.

Fuel is reported monthly; labor, maintenance and station expenses quarterly,
in thousands of dollars. Quarterly pools are summed per quarter before they
are spread over its three months, so the expansion touches one row per
carrier-quarter rather than every raw row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.expressions import (
    add_all,
    carrier_code,
    month_key,
    month_quarter,
    month_year,
    number_or_null,
    number_or_zero,
    quarter_months,
)
from skyledger.functions.rules import THOUSANDS_THRESHOLD
from skyledger.plans.segments import FACT_SEGMENTS_SQL_BODY
from skyledger.sources.conform import (
    DB1B_CARRIER,
    OPEX_POOLS,
    P12A_CARRIER,
    P12A_COST,
    P12A_GALLONS,
    P52_CARRIER,
    opex_pool_columns,
    require_field,
)

FINANCIAL_COLUMNS = ["month", "fuel_expense", "labor_expense", "maint_expense", "station_other", "fuel_gallons"]
OPEX_OUTPUT = {"labor": "labor_expense", "maintenance": "maint_expense", "station": "station_other"}


def _fuel_rows(p12a: DataFrame) -> DataFrame:
    carrier = require_field(p12a, P12A_CARRIER, "carrier")
    gallons = require_field(p12a, P12A_GALLONS, "fuel gallons")
    cost = require_field(p12a, P12A_COST, "fuel cost")
    return p12a.select(
        carrier_code(F.col(carrier).cast("string")).alias("carrier"),
        month_key("year", "month").alias("month"),
        number_or_null(F.col(f"`{gallons}`")).alias("gallons"),
        number_or_null(F.col(f"`{cost}`")).alias("cost"),
    ).where(F.col("month").isNotNull())


def _fuel_rollup(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("fuel_expense"),
        F.coalesce(F.sum("gallons"), F.lit(0.0)).alias("fuel_gallons"),
    )


def monthly_fuel(p12a: DataFrame, carrier: str = "WN") -> DataFrame:
    """One carrier's monthly fuel dollars and gallons; no unit scaling."""
    rows = _fuel_rows(p12a).where(F.col("carrier") == carrier.strip().upper())
    return _fuel_rollup(rows, ["month"])


def opex_values(p52: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, dict[str, list[str]]]:
    """Expense rows with every pool column parsed and scaled to dollars, and the columns to ``keep``.

    Values that are null, NaN or not a plain number count 0. When the largest
    value of all rows of all carriers is below 1e9 the extract is taken to be
    in thousands and every value is multiplied by 1000; the maximum is a
    one-row aggregate applied as a scalar subquery.
    """
    pools = opex_pool_columns(p52.columns)
    carrier = require_field(p52, P52_CARRIER, "carrier")
    numeric: list[str] = []
    for cols in pools.values():
        for c in cols:
            if c not in numeric:
                numeric.append(c)
    types = dict(p52.dtypes)
    parsed = p52.select(
        carrier_code(F.col(carrier).cast("string")).alias("carrier"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        *keep,
        *[number_or_zero(F.col(f"`{c}`"), text=types[c] == "string").alias(f"v{i}") for i, c in enumerate(numeric)],
    )
    vcols = [f"v{i}" for i in range(len(numeric))]
    largest = parsed.agg(F.max(F.greatest(*[F.col(v) for v in vcols]) if len(vcols) > 1 else F.col(vcols[0])))
    scale = F.when(largest.scalar() < THOUSANDS_THRESHOLD, F.lit(1000.0)).otherwise(F.lit(1.0))
    scaled = parsed.select("carrier", "year", "quarter", *keep, *[(F.col(v) * scale).alias(v) for v in vcols])
    index = {c: f"v{i}" for i, c in enumerate(numeric)}
    return scaled, {pool: [index[c] for c in cols] for pool, cols in pools.items()}


def _opex_rollup(scaled: DataFrame, pools: dict[str, list[str]], keys: list[str]) -> DataFrame:
    vcols = sorted({v for vs in pools.values() for v in vs}, key=lambda s: int(s[1:]))
    quarterly = scaled.where(F.col("year").isNotNull() & F.col("quarter").isNotNull()).groupBy(
        *keys, "year", "quarter"
    ).agg(*[F.sum(v).alias(v) for v in vcols])
    return quarterly.select(
        *keys,
        F.explode(quarter_months("year", "quarter")).alias("month"),
        *[(add_all(F.col(v) for v in pools[p]) / 3.0).alias(OPEX_OUTPUT[p]) for p in OPEX_POOLS],
    )


def quarterly_opex(p52: DataFrame, carrier: str = "WN") -> DataFrame:
    """One carrier's labor, maintenance and station expenses per year and quarter, in dollars."""
    scaled, pools = opex_values(p52)
    rows = scaled.where(F.col("carrier") == carrier.strip().upper())
    rows = rows.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    vcols = sorted({v for vs in pools.values() for v in vs}, key=lambda s: int(s[1:]))
    q = rows.groupBy("year", "quarter").agg(*[F.sum(v).alias(v) for v in vcols])
    return q.select(
        "year", "quarter", *[add_all(F.col(v) for v in pools[p]).alias(OPEX_OUTPUT[p]) for p in OPEX_POOLS]
    )


def monthly_opex(p52: DataFrame, carrier: str = "WN", by: Sequence[str] = ()) -> DataFrame:
    """One carrier's quarterly labor, maintenance and station expenses as monthly pools in dollars.

    ``by`` names columns of the extract, such as the aircraft type, that have pools of their own.
    """
    scaled, pools = opex_values(p52, by)
    rows = scaled.where(F.col("carrier") == carrier.strip().upper())
    return _opex_rollup(rows, pools, list(by))


def _combine(fuel: DataFrame, opex: DataFrame, flown: DataFrame, keys: list[str]) -> DataFrame:
    """Pools per key for keys that were flown and appear in either source.

    Fuel rows, expense rows and flown-key markers are stacked and combined by
    one aggregate (a single shuffle, pre-aggregated map-side) instead of an
    outer join followed by a semi-join; a side missing a key adds 0.
    """
    zero = F.lit(0.0)
    pool_cols = FINANCIAL_COLUMNS[1:]
    fuel_part = fuel.select(
        *keys,
        *[F.col(c) if c in ("fuel_expense", "fuel_gallons") else zero.alias(c) for c in pool_cols],
        F.lit(1).alias("_pool"),
        F.lit(0).alias("_flown"),
    )
    opex_part = opex.select(
        *keys,
        *[zero.alias(c) if c in ("fuel_expense", "fuel_gallons") else F.col(c) for c in pool_cols],
        F.lit(1).alias("_pool"),
        F.lit(0).alias("_flown"),
    )
    flown_part = flown.select(*keys, *[zero.alias(c) for c in pool_cols], F.lit(0).alias("_pool"), F.lit(1).alias("_flown"))
    stacked = fuel_part.unionByName(opex_part).unionByName(flown_part)
    g = stacked.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in pool_cols], F.max("_pool").alias("_pool"), F.max("_flown").alias("_flown")
    )
    return g.where((F.col("_pool") == 1) & (F.col("_flown") == 1)).select(*keys, *pool_cols)


def fact_financials(fuel: DataFrame, opex: DataFrame, segments: DataFrame) -> DataFrame:
    """Monthly pools for the months flown; a side missing a month counts 0."""
    return _combine(fuel, opex, segments.select("month"), ["month"]).select(*FINANCIAL_COLUMNS)


def carrier_monthly_pools(p12a: DataFrame, p52: DataFrame, segments_all: DataFrame) -> DataFrame:
    """Monthly pools of every carrier for the months that carrier flew.

    The thousands rule is decided once over all rows, exactly as for a single
    carrier, so each carrier's rows equal its own single-carrier run.
    """
    fuel = _fuel_rollup(_fuel_rows(p12a).where(F.col("carrier").isNotNull()), ["carrier", "month"])
    scaled, pools = opex_values(p52)
    opex = _opex_rollup(scaled.where(F.col("carrier").isNotNull()), pools, ["carrier"])
    flown = segments_all.select("carrier", "month")
    return _combine(fuel, opex, flown, ["carrier", "month"]).select("carrier", *FINANCIAL_COLUMNS)


def opex_column_selection(spark: SparkSession, p52: DataFrame) -> DataFrame:
    """Which expense-extract columns feed each pool (a description of the extract's schema)."""
    pools = opex_pool_columns(p52.columns)
    rows = [(pool, c) for pool, cols in pools.items() for c in cols]
    schema = T.StructType([T.StructField("pool", T.StringType()), T.StructField("column_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def source_month_coverage(
    segments: DataFrame, fuel: DataFrame, opex: DataFrame, db1b: DataFrame, carrier: str = "WN"
) -> DataFrame:
    """Per month, which sources report the carrier; flags flown months whose pools are missing."""
    seg_m = segments.select("month").distinct().withColumn("has_segments", F.lit(True))
    fuel_m = fuel.select("month").distinct().withColumn("has_fuel", F.lit(True))
    opex_m = opex.select("month").distinct().withColumn("has_opex", F.lit(True))
    ccol = require_field(db1b, DB1B_CARRIER, "carrier")
    fare_q = (
        db1b.where(carrier_code(F.col(ccol).cast("string")) == carrier.strip().upper())
        .select(F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"))
        .distinct()
        .withColumn("has_fares", F.lit(True))
    )
    months = seg_m.join(fuel_m, "month", "full").join(opex_m, "month", "full")
    months = months.select(
        "month",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_segments", "has_fuel", "has_opex")],
    ).withColumn("year", month_year("month")).withColumn("quarter", month_quarter("month"))
    out = months.join(fare_q, ["year", "quarter"], "left")
    return out.select(
        "month",
        "has_segments",
        "has_fuel",
        "has_opex",
        F.coalesce(F.col("has_fares"), F.lit(False)).alias("has_fares"),
        (F.col("has_segments") & ~(F.col("has_fuel") & F.col("has_opex"))).alias("missing_pool"),
    )


_CLEAN = "upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g'))"

# Reference SQL for one carrier's (WN) monthly fuel dollars and gallons.
MONTHLY_FUEL_SQL_BODY = f"""
  SELECT printf('%04d-%02d', year, month) AS month,
         COALESCE(SUM(sdomt_cost), 0.0) AS fuel_expense,
         COALESCE(SUM(sdomt_gallons), 0.0) AS fuel_gallons
  FROM p12a_fuel
  WHERE {_CLEAN} = 'WN' AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY 1
"""
MONTHLY_FUEL_SQL = MONTHLY_FUEL_SQL_BODY

_NUM_TEXT = (
    "COALESCE(CASE WHEN regexp_full_match(trim(oth_flt_fly_ops), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(oth_flt_fly_ops) AS DOUBLE) END, 0.0)"
)


def _num(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"


# Common table expressions (DuckDB): expense rows as numbers, and the factor that makes them dollars.
OPEX_VALUES_SQL_CTES = f"""
  v AS (
    SELECT {_CLEAN} AS carrier, year, quarter, aircraft_type,
           {_num('pilot_fly_ops')} AS pilot, {_NUM_TEXT} AS oth, {_num('benefits_fly_ops')} AS ben,
           {_num('tot_dir_maint')} AS maint, {_num('tot_air_op_expenses')} AS station
    FROM p52_expenses
  ),
  s AS (SELECT CASE WHEN MAX(greatest(pilot, oth, ben, maint, station)) < 1e9 THEN 1000.0 ELSE 1.0 END AS k FROM v)"""

# Common table expressions (DuckDB) for carrier WN's quarterly expense sums in dollars.
_OPEX_QUARTER_CTES = f"""
  WITH {OPEX_VALUES_SQL_CTES},
  q AS (
    SELECT year, quarter, SUM(pilot * k) AS pilot, SUM(oth * k) AS oth, SUM(ben * k) AS ben,
           SUM(maint * k) AS maint, SUM(station * k) AS station
    FROM v, s WHERE carrier = 'WN' AND year IS NOT NULL AND quarter IS NOT NULL
    GROUP BY year, quarter
  )
"""

# Reference SQL for one carrier's (WN) monthly labor, maintenance and station pools.
MONTHLY_OPEX_SQL_BODY = _OPEX_QUARTER_CTES + """
  SELECT printf('%04d-%02d', year, quarter * 3 - 2 + i) AS month,
         (pilot + oth + ben) / 3.0 AS labor_expense,
         maint / 3.0 AS maint_expense,
         station / 3.0 AS station_other
  FROM q, range(3) t(i)
"""
MONTHLY_OPEX_SQL = MONTHLY_OPEX_SQL_BODY

# Reference SQL for the monthly pools of the flown months of carrier WN.
FACT_FINANCIALS_SQL_BODY = """
  SELECT COALESCE(o.month, f.month) AS month,
         COALESCE(f.fuel_expense, 0.0) AS fuel_expense,
         COALESCE(o.labor_expense, 0.0) AS labor_expense,
         COALESCE(o.maint_expense, 0.0) AS maint_expense,
         COALESCE(o.station_other, 0.0) AS station_other,
         COALESCE(f.fuel_gallons, 0.0) AS fuel_gallons
  FROM opex o FULL OUTER JOIN fuel f ON o.month = f.month
  WHERE COALESCE(o.month, f.month) IN (SELECT month FROM seg)
"""


def _financials_ctes(seg_body: str) -> str:
    return (
        f"seg AS ({seg_body}), fuel AS ({MONTHLY_FUEL_SQL_BODY}), opex AS ({MONTHLY_OPEX_SQL_BODY}), "
        f"fin AS ({FACT_FINANCIALS_SQL_BODY})"
    )

# Reference SQL for the monthly pools of the flown months of carrier WN.
FACT_FINANCIALS_SQL = f"""
WITH {_financials_ctes(FACT_SEGMENTS_SQL_BODY)}
SELECT * FROM fin
"""

# Reference SQL for carrier WN's quarterly expense pools in dollars.
QUARTERLY_OPEX_SQL = _OPEX_QUARTER_CTES + """
  SELECT year, quarter, pilot + oth + ben AS labor_expense, maint AS maint_expense, station AS station_other FROM q
"""

# Reference SQL for the expense columns that feed each pool, from the extract's own column list.
OPEX_COLUMN_SELECTION_SQL = """
WITH c AS (
  SELECT column_name, trim(upper(regexp_replace(column_name, '[^A-Za-z0-9]+', '_', 'g')), '_') AS k
  FROM information_schema.columns WHERE table_name = 'p52_expenses'
),
pref AS (
  SELECT 'labor' AS pool, column_name FROM c
  WHERE k IN ('PILOT_FLY_OPS', 'OTH_FLT_FLY_OPS', 'BENEFITS_FLY_OPS', 'PILOTFLYOPS', 'OTHFLTFLYOPS', 'BENEFITSFLYOPS')
  UNION ALL SELECT 'maintenance', column_name FROM c WHERE k IN ('TOT_DIR_MAINT', 'TOTDIRMAINT')
  UNION ALL SELECT 'station', column_name FROM c WHERE k IN ('TOT_AIR_OP_EXPENSES', 'TOTAIROPEXPENSES')
),
pat AS (
  SELECT 'labor' AS pool, column_name FROM c
  WHERE regexp_matches(k, 'PILOT|OTH(ER)?_?FLT|FLIGHT_PERSONNEL|BENEFIT|PERSONNEL|WAGE|PAYROLL|SALAR')
  UNION ALL SELECT 'maintenance', column_name FROM c WHERE regexp_matches(k, 'MAINT|REPAIR|OVERHAUL|AIRWORTH|MATERIALS')
  UNION ALL SELECT 'station', column_name FROM c WHERE regexp_matches(k, 'TOTAIROPEXPENSES|STATION|GROUND|HANDLING|TRAFFIC')
)
SELECT pool, column_name FROM pref
UNION ALL
SELECT pool, column_name FROM pat WHERE pool NOT IN (SELECT pool FROM pref)
"""

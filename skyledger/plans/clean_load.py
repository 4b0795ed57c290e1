"""Load traffic extracts for publication: repeated rows once, broken rows set aside with their reasons, activity from the rest."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.expressions import month_key
from skyledger.plans.quality import segment_rules
from skyledger.plans.segments import fact_segments_all_carriers
from skyledger.sources.sinks import read_partitioned, table_path, write_partitioned

USED = (
    "year", "month", "carrier", "origin", "dest", "aircraft_type", "departures_performed", "ramp_to_ramp", "seats",
    "passengers", "distance",
)


def _without_nan(t100: DataFrame) -> DataFrame:
    doubles = [f.name for f in t100.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return t100.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})


def broken_rows(t100: DataFrame) -> DataFrame:
    """Each row that breaks a rule of :func:`segment_rules`, once, with ``rules``, the names of all that it breaks.

    Rows are picked before equal ones are merged, so only broken ones are shuffled.
    """
    rows = _without_nan(t100)
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in segment_rules().items()]))
    return rows.withColumn("rules", failed).where(F.size("rules") > 0).distinct()


def clean_rows(t100: DataFrame) -> DataFrame:
    """The other rows, once each, with the columns that activity is built from.

    Rows are the same if all their columns are, nulls included. Two hashes stand
    for the unused columns, names and free texts among them, in the shuffle.
    """
    rows = _without_nan(t100)
    # A hash passes over nulls, so where they stand is hashed as well.
    every = [*map(F.col, rows.columns), *[F.col(c).isNull() for c in rows.columns]]
    whole = [F.xxhash64(*every).alias("_one"), F.xxhash64(F.lit(1), *every).alias("_two")]
    sound = rows.where(~reduce(or_, segment_rules().values()))
    return sound.select(*USED, *whole).distinct().drop("_one", "_two")


def clean_segment_load(t100: DataFrame, store: str) -> DataFrame:
    """Store an extract's broken rows and its clean monthly activity for every carrier; return the activity.

    Both tables are replaced for the months that the extract has and keep their
    other months, so loading a file again changes nothing. Broken rows without a
    month join those stored before.
    """
    spark, aside = t100.sparkSession, table_path(store, "segments_set_aside")
    flight_month = month_key("year", "month").alias("flight_month")
    months = [r.flight_month for r in t100.select(flight_month).distinct().where("flight_month is not null").collect()]
    broken = broken_rows(t100).select("*", flight_month)
    earlier = read_partitioned(spark, aside, broken.schema).where("flight_month is null")
    write_partitioned(broken.union(earlier).distinct(), aside, ["flight_month"], replace=months)
    activity = fact_segments_all_carriers(clean_rows(t100))
    return write_partitioned(activity, table_path(store, "clean_segments"), replace=months)


# DuckDB: distinct traffic rows with NaN as null, and the condition that a row breaks no rule.
DISTINCT_SEGMENTS_SQL_BODY = """
  SELECT DISTINCT * REPLACE (
    nullif(departures_scheduled, 'nan') AS departures_scheduled, nullif(departures_performed, 'nan') AS departures_performed,
    nullif(seats, 'nan') AS seats, nullif(passengers, 'nan') AS passengers, nullif(freight, 'nan') AS freight,
    nullif(mail, 'nan') AS mail, nullif(distance, 'nan') AS distance, nullif(ramp_to_ramp, 'nan') AS ramp_to_ramp,
    nullif(air_time, 'nan') AS air_time)
  FROM t100_segments
"""
SOUND_SEGMENT_SQL = """
  year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND aircraft_type IS NOT NULL AND departures_performed >= 0 AND passengers <= seats AND distance > 0
  AND ramp_to_ramp IS NOT NULL
"""

# Reference SQL (DuckDB) for the clean monthly activity of every carrier.
CLEAN_SEGMENT_LOAD_SQL = f"""
WITH raw AS ({DISTINCT_SEGMENTS_SQL_BODY}),
g AS (
  SELECT upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) AS carrier, printf('%04d-%02d', year, month) AS month,
         origin, dest, CAST(aircraft_type AS VARCHAR) AS fleet_type, SUM(departures_performed) AS deps,
         SUM(ramp_to_ramp) AS ramp, SUM(seats) AS seats, SUM(passengers) AS pax, AVG(distance) AS miles
  FROM raw WHERE {SOUND_SEGMENT_SQL}
  GROUP BY ALL
)
SELECT carrier, month, origin, dest, fleet_type, CAST(trunc(deps) AS BIGINT) AS departures, ramp / 60.0 AS block_hours,
       seats * miles AS ASMs, pax * miles AS RPMs, CAST(trunc(pax) AS BIGINT) AS pax
FROM g WHERE seats * miles > 0
"""

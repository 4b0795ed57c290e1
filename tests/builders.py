"""Small hand-built inputs for the tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.sources.tables import (
    DB1B_SCHEMA,
    FACT_FARES_SCHEMA,
    FACT_FINANCIALS_SCHEMA,
    FACT_SEGMENTS_SCHEMA,
    P12A_SCHEMA,
    P52_SCHEMA,
    T100_SCHEMA,
)


def _rows(schema, rows):
    names = schema.fieldNames()
    out = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        out.append(tuple(r.get(n) for n in names))
    return out


def t100(spark: SparkSession, rows: list[dict]):
    base = {
        "year": 2023, "month": 7, "airline_id": 1, "carrier": "WN", "carrier_name": "Test Air",
        "origin": "AAA", "origin_city_name": "A", "dest": "BBB", "dest_city_name": "B",
        "aircraft_type": "B737-700", "service_class": "F", "departures_performed": 10.0, "seats": 1000.0,
        "passengers": 800.0, "freight": 0.0, "mail": 0.0, "distance": 500.0, "ramp_to_ramp": 900.0,
        "air_time": 800.0, "source_file": "f.csv", "extracted_at": None,
    }
    return spark.createDataFrame(_rows(T100_SCHEMA, [{**base, **r} for r in rows]), T100_SCHEMA)


def db1b(spark: SparkSession, rows: list[dict]):
    base = {
        "mkt_id": 1, "itin_id": 1, "year": 2023, "quarter": 3, "reporting_carrier": "WN", "ticket_carrier": "WN",
        "origin": "AAA", "dest": "BBB", "market_coupons": 1, "passengers": 1.0, "market_fare": 100.0,
        "market_distance": 500.0, "bulk_fare": 0.0,
    }
    out = []
    for i, r in enumerate(rows):
        out.append({**base, "mkt_id": i + 1, **r})
    return spark.createDataFrame(_rows(DB1B_SCHEMA, out), DB1B_SCHEMA)


def p12a(spark: SparkSession, rows: list[dict]):
    base = {
        "year": 2023, "month": 7, "airline_id": 1, "unique_carrier": "WN", "carrier": "WN", "carrier_name": "Test Air",
        "carrier_group": 3, "sdomt_gallons": 1000.0, "sdomt_cost": 5000.0, "tint_gallons": None, "tint_cost": None,
        "total_gallons": 1000.0, "total_cost": 5000.0,
    }
    return spark.createDataFrame(_rows(P12A_SCHEMA, [{**base, **r} for r in rows]), P12A_SCHEMA)


def p52(spark: SparkSession, rows: list[dict]):
    base = {
        "year": 2023, "quarter": 3, "airline_id": 1, "unique_carrier": "WN", "carrier": "WN", "carrier_name": "Test Air",
        "aircraft_group": 6, "aircraft_type": "B737-700", "pilot_fly_ops": 30.0, "oth_flt_fly_ops": "0",
        "benefits_fly_ops": 0.0, "fuel_fly_ops": 0.0, "tot_fly_ops": 0.0, "tot_dir_maint": 60.0,
        "tot_air_op_expenses": 90.0,
    }
    return spark.createDataFrame(_rows(P52_SCHEMA, [{**base, **r} for r in rows]), P52_SCHEMA)


def segments(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, FACT_SEGMENTS_SCHEMA)


def financials(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, FACT_FINANCIALS_SCHEMA)


def fares(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, FACT_FARES_SCHEMA)

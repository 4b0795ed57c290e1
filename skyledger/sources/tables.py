"""Declared schemas of the raw extracts and the fact tables, and their readers.

Raw tables keep the columns that they have; those that the declared schemas know
get the declared types, so a month key stays text. Readers take the folder that
holds the tables as an argument.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources.conform import (
    DB1B_CARRIER,
    DB1B_MARKET_FARE,
    DB1B_PASSENGERS,
    P12A_CARRIER,
    P12A_COST,
    P12A_GALLONS,
    P52_CARRIER,
    clean_header,
    find_field,
    opex_pool_columns,
)
from skyledger.sources.files import csv_layouts, matching_files, path_exists
from skyledger.sources.sinks import read_partitioned

T100_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("airline_id", T.LongType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("origin_city_name", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("dest_city_name", T.StringType()),
        T.StructField("aircraft_type", T.StringType()),
        T.StructField("service_class", T.StringType()),
        T.StructField("departures_scheduled", T.DoubleType()),
        T.StructField("departures_performed", T.DoubleType()),
        T.StructField("seats", T.DoubleType()),
        T.StructField("passengers", T.DoubleType()),
        T.StructField("freight", T.DoubleType()),
        T.StructField("mail", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("ramp_to_ramp", T.DoubleType()),
        T.StructField("air_time", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

DB1B_SCHEMA = T.StructType(
    [
        T.StructField("mkt_id", T.LongType()),
        T.StructField("itin_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("reporting_carrier", T.StringType()),
        T.StructField("ticket_carrier", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("market_coupons", T.IntegerType()),
        T.StructField("passengers", T.DoubleType()),
        T.StructField("market_fare", T.DoubleType()),
        T.StructField("market_distance", T.DoubleType()),
        T.StructField("bulk_fare", T.DoubleType()),
    ]
)

P12A_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("airline_id", T.LongType()),
        T.StructField("unique_carrier", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("carrier_group", T.IntegerType()),
        T.StructField("sdomt_gallons", T.DoubleType()),
        T.StructField("sdomt_cost", T.DoubleType()),
        T.StructField("tint_gallons", T.DoubleType()),
        T.StructField("tint_cost", T.DoubleType()),
        T.StructField("total_gallons", T.DoubleType()),
        T.StructField("total_cost", T.DoubleType()),
    ]
)

P52_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("airline_id", T.LongType()),
        T.StructField("unique_carrier", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("aircraft_group", T.IntegerType()),
        T.StructField("aircraft_type", T.StringType()),
        T.StructField("pilot_fly_ops", T.DoubleType()),
        T.StructField("oth_flt_fly_ops", T.StringType()),
        T.StructField("benefits_fly_ops", T.DoubleType()),
        T.StructField("fuel_fly_ops", T.DoubleType()),
        T.StructField("tot_fly_ops", T.DoubleType()),
        T.StructField("tot_dir_maint", T.DoubleType()),
        T.StructField("tot_air_op_expenses", T.DoubleType()),
    ]
)

SCENARIOS_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("scenario_name", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("fuel_pct", T.DoubleType()),
        T.StructField("lf_pts", T.DoubleType()),
    ]
)

RAW_SCHEMAS = {
    "t100_segments": T100_SCHEMA,
    "db1b_markets": DB1B_SCHEMA,
    "p12a_fuel": P12A_SCHEMA,
    "p52_expenses": P52_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
}

FACT_SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("fleet_type", T.StringType()),
        T.StructField("departures", T.LongType()),
        T.StructField("block_hours", T.DoubleType()),
        T.StructField("ASMs", T.DoubleType()),
        T.StructField("RPMs", T.DoubleType()),
        T.StructField("pax", T.LongType()),
    ]
)

FACT_FINANCIALS_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in ("fuel_expense", "labor_expense", "maint_expense", "station_other", "fuel_gallons")
    ]
)

FACT_FARES_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("yield_est", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("pax", T.DoubleType()),
        T.StructField("coverage", T.DoubleType()),
        T.StructField("confidence", T.StringType()),
    ]
)

ECONOMICS_COLUMNS = [
    "month", "origin", "dest", "fleet_type", "departures", "block_hours", "ASMs", "RPMs", "pax",
    "revenue", "rasm", "fuel_cost", "labor_cost", "maint_cost", "station_cost",
    "total_cost", "casm", "margin", "margin_per_ASM",
]

ROUTE_ECONOMICS_SCHEMA = T.StructType(
    list(FACT_SEGMENTS_SCHEMA.fields)
    + [T.StructField(c, T.DoubleType()) for c in ECONOMICS_COLUMNS[9:]]
)

FACT_SCHEMAS = {
    "fact_segments": FACT_SEGMENTS_SCHEMA,
    "fact_segments_all_carriers": T.StructType([T.StructField("carrier", T.StringType()), *FACT_SEGMENTS_SCHEMA.fields]),
    "fact_financials": FACT_FINANCIALS_SCHEMA,
    "fact_fares": FACT_FARES_SCHEMA,
    "fact_route_economics": ROUTE_ECONOMICS_SCHEMA,
}


#: Fields of each extract that jobs find under several names, and those that no file of it may lack.
ACCEPTED = {
    "db1b_markets": {"reporting_carrier": DB1B_CARRIER, "passengers": DB1B_PASSENGERS, "market_fare": DB1B_MARKET_FARE},
    "p12a_fuel": {"carrier": P12A_CARRIER, "sdomt_gallons": P12A_GALLONS, "sdomt_cost": P12A_COST},
    "p52_expenses": {"carrier": P52_CARRIER},
}
REQUIRED = {
    "t100_segments": (
        "year", "month", "carrier", "origin", "dest", "aircraft_type",
        "departures_performed", "ramp_to_ramp", "seats", "passengers", "distance",
    ),
    "db1b_markets": ("year", "quarter", "reporting_carrier", "origin", "dest", "passengers"),
    "p12a_fuel": ("year", "month", "carrier", "sdomt_gallons", "sdomt_cost"),
    "p52_expenses": ("year", "quarter", "carrier"),
}


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw extract under ``root``: ``{name}.parquet``, or all CSV files whose names start with ``{name}``.

    Columns that the declared schema knows, whatever the case and punctuation of
    their headers, get its types. Others stay as stored, so that a field can be
    found under another accepted name. A column that is absent stays absent, and
    a job that needs it fails by its name.

    CSV files may differ in their headers and the order of their columns. Then
    fields are found in each file by its own header, and files are stacked by
    field, repeated rows included.
    """
    path, schema = os.path.join(root, name), RAW_SCHEMAS[name]
    accepted, required = ACCEPTED.get(name, {}), REQUIRED.get(name, ())
    files = [] if path_exists(spark, f"{path}.parquet") else matching_files(spark, f"{path}*.csv")
    if not files:
        return _typed(spark.read.parquet(f"{path}.parquet"), schema, accepted)
    parts = []
    for layout in csv_layouts(spark, files):
        part = _read_csv(spark, layout)
        for field in required:
            names = accepted.get(field, (clean_header(field),))
            if find_field(part.columns, names) is None:
                raise KeyError(f"{layout[0]} has no column for {field}: none of {list(names)}")
        parts.append(part)
    if len(parts) > 1:
        parts = [_under_declared_names(part, schema, accepted) for part in parts]
    if name == "p52_expenses" and len({str(opex_pool_columns(part.columns)) for part in parts}) > 1:
        raise ValueError("expense files name different columns for the same pools; load them one at a time")
    stack = lambda a, b: a.unionByName(b, allowMissingColumns=True)
    return reduce(stack, [_typed(part, schema, accepted) for part in parts])


def _read_csv(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """CSV files with the same header, every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(list(files))


def _under_declared_names(raw: DataFrame, schema: T.StructType, accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """Every field that the schema declares under its name there, other columns under their cleaned headers."""
    fields = {f.name: find_field(raw.columns, accepted.get(f.name, (clean_header(f.name),))) for f in schema.fields}
    taken = {clean_header(f) for f in fields} | {clean_header(c) for c in fields.values() if c}
    others = {clean_header(c): c for c in reversed(raw.columns) if clean_header(c) not in taken}
    return raw.select(*[F.col(f"`{c}`").alias(f) for f, c in {**fields, **others}.items() if c])


def _typed(raw: DataFrame, schema: T.StructType, accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """The same columns, with the declared types of the fields that they hold under any accepted name."""
    declared = {clean_header(f.name): f for f in schema.fields}
    others = {find_field(raw.columns, accepted.get(f.name, (clean_header(f.name),))): f for f in reversed(schema.fields)}
    columns = []
    for stored in raw.schema.fields:
        column, field = F.col(f"`{stored.name}`"), declared.get(clean_header(stored.name))
        same = field is None or stored.name.upper() == field.name.upper()
        name, field = (stored.name if same else field.name), field or others.get(stored.name)
        if field is not None and stored.dataType != field.dataType:
            column = _cast_text(column, field.dataType) if isinstance(stored.dataType, T.StringType) else column.cast(field.dataType)
        columns.append(column.alias(name))
    return raw.select(*columns)


def read_fact(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored fact table (Parquet, partitioned by month) with its declared schema."""
    return read_partitioned(spark, path, FACT_SCHEMAS[name])


def read_raw_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Raw CSV extracts with every column of ``schema``, found by header name, whatever their order in each file.

    Files are stacked by column name and repeated rows are kept. A declared
    column missing from a file is an error.
    """
    parts = []
    for path in [paths] if isinstance(paths, str) else paths:
        raw = _read_csv(spark, [path])
        found = {f.name: find_field(raw.columns, (clean_header(f.name),)) for f in schema.fields}
        missing = [name for name, column in found.items() if column is None]
        if missing:
            raise KeyError(f"{path}: missing columns {missing}")
        parts.append(raw.select(*[_cast_text(F.col(f"`{found[f.name]}`"), f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def _cast_text(c, dtype: T.DataType):
    """Text to a declared type; unparseable values and ``NaN`` become null instead of failing."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType)):
        number = F.trim(c).try_cast("double")
        return F.when(~F.isnan(number), number).try_cast(dtype)
    return F.trim(c).try_cast(dtype)


def _opened(name: str) -> property:
    """An input that is opened at its first use, and that can be replaced by another."""

    def put(self: Extracts, table: DataFrame) -> None:
        self._sources[name] = table

    return property(lambda self: self._table(name), put)


class Extracts:
    """The raw inputs of one run, each opened when a job first uses it.

    Inputs are DataFrames, or functions without arguments that return one.
    """

    def __init__(self, t100, db1b, p12a, p52, scenarios=None):
        self._sources = {"t100": t100, "db1b": db1b, "p12a": p12a, "p52": p52, "scenarios": scenarios}

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Extracts:
        names = ("t100_segments", "db1b_markets", "p12a_fuel", "p52_expenses", "scenarios")
        return cls(*[partial(read_raw, spark, root, name) for name in names])

    def _table(self, name: str) -> DataFrame:
        if callable(self._sources[name]):
            self._sources[name] = self._sources[name]()
        return self._sources[name]

    t100 = _opened("t100")
    db1b = _opened("db1b")
    p12a = _opened("p12a")
    p52 = _opened("p52")
    scenarios = _opened("scenarios")

    def quarter_of(self, month: str) -> Extracts:
        """The same extracts with only the quarter of a ``YYYY-MM`` month; the filters reach the scans.

        Expenses stay whole: their unit is judged by the largest of all values.
        """
        year, quarter = int(month[:4]), (int(month[5:7]) + 2) // 3
        months = (F.col("year") == year) & F.col("month").between(quarter * 3 - 2, quarter * 3)
        return Extracts(
            t100=lambda: self.t100.where(months),
            db1b=lambda: self.db1b.where((F.col("year") == year) & (F.col("quarter") == quarter)),
            p12a=lambda: self.p12a.where(months),
            p52=lambda: self.p52,
            scenarios=lambda: self.scenarios,
        )

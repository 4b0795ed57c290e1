"""Lazy builder of one carrier's fact tables from the raw extracts.

Each property is a lazy DataFrame built once per builder, so reports that need
several facts share the same plan objects and Spark can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.rules import DEFAULT_RULES, AllocationRules
from skyledger.plans import economics, fares, financials, segments
from skyledger.session import cut_lineage
from skyledger.sources.sinks import table_path, write_partitioned
from skyledger.sources.tables import Extracts, read_fact


class CarrierFacts:
    """Fact tables of one carrier (segments, pools, fares, economics) over all months."""

    def __init__(
        self,
        extracts: Extracts,
        carrier: str = "WN",
        rules: AllocationRules = DEFAULT_RULES,
        materialize: bool = True,
    ):
        self.extracts = extracts
        self.carrier = carrier
        self.rules = rules
        self.materialize = materialize

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        root: str,
        carrier: str = "WN",
        rules: AllocationRules = DEFAULT_RULES,
        materialize: bool = True,
        month: str | None = None,
    ):
        """Facts of all months, or, for reports on one ``month``, of that month's quarter alone."""
        extracts = Extracts.load(spark, root)
        return cls(extracts.quarter_of(month) if month else extracts, carrier, rules, materialize)

    @classmethod
    def from_stored_segments(
        cls,
        spark: SparkSession,
        root: str,
        segments_store: str,
        carrier: str = "WN",
        rules: AllocationRules = DEFAULT_RULES,
    ) -> CarrierFacts:
        """Facts of one carrier whose segment facts come from a stored all-carrier rollup.

        The stored table is partitioned by month and sorted by carrier within
        each month (see :func:`store_segments_all_carriers`), so the carrier
        filter on its clean code reaches the Parquet scan as a row-group
        filter; the raw traffic extract is not read again.
        """
        facts = cls(Extracts.load(spark, root), carrier, rules, materialize=False)
        stored = read_fact(spark, segments_store, "fact_segments_all_carriers")
        code = carrier.strip().upper()
        facts.__dict__["segments"] = stored.where(stored["carrier"] == code).select(*segments.SEGMENT_COLUMNS)
        return facts

    @classmethod
    def from_store(
        cls,
        spark: SparkSession,
        root: str,
        store: str,
        carrier: str = "WN",
        rules: AllocationRules = DEFAULT_RULES,
    ) -> CarrierFacts:
        """Facts read back from a store written by a stored refresh, instead of recomputed.

        The stored tables are partitioned by month, so a report on one month
        reads only that month's files (partition pruning) and the raw extracts
        are needed only for jobs that use them directly.
        """
        facts = cls(Extracts.load(spark, root), carrier, rules, materialize=False)
        for name, attr in (
            ("fact_segments", "segments"),
            ("fact_financials", "financials"),
            ("fact_fares", "fares"),
            ("fact_route_economics", "economics"),
        ):
            facts.__dict__[attr] = read_fact(spark, table_path(store, name, carrier), name)
        return facts

    @cached_property
    def segments(self) -> DataFrame:
        """Segment facts, checkpointed once when ``materialize`` is set.

        Several facts (market traffic, shares, fares, driver totals, the
        allocation itself) read the segment facts; without the checkpoint each
        would rescan and re-aggregate the raw traffic extract, since column
        pruning makes their sub-plans differ and defeats exchange reuse.
        """
        seg = segments.fact_segments(self.extracts.t100, self.carrier)
        return cut_lineage(seg) if self.materialize else seg

    @cached_property
    def market(self) -> DataFrame:
        return segments.market_traffic(self.segments)

    @cached_property
    def fuel(self) -> DataFrame:
        return financials.monthly_fuel(self.extracts.p12a, self.carrier)

    @cached_property
    def opex(self) -> DataFrame:
        return financials.monthly_opex(self.extracts.p52, self.carrier)

    @cached_property
    def financials(self) -> DataFrame:
        return financials.fact_financials(self.fuel, self.opex, self.segments)

    @cached_property
    def fares_traffic(self) -> DataFrame:
        rows = fares.fare_rows(self.extracts.db1b)
        rows = rows.where(rows["carrier"] == self.carrier.strip().upper()).drop("carrier")
        return fares.fares_with_traffic(rows, self.segments)

    @cached_property
    def fares(self) -> DataFrame:
        return self.fares_traffic.select(*fares.FARE_COLUMNS)

    @cached_property
    def economics(self) -> DataFrame:
        return economics.route_economics(self.segments, self.financials, self.fares, self.rules)

    @cached_property
    def economics_with_yield(self) -> DataFrame:
        return economics.route_economics(self.segments, self.financials, self.fares, self.rules, keep_yield=True)


class AllCarrierFacts:
    """The same fact tables for every carrier at once, keyed by carrier."""

    def __init__(self, extracts: Extracts, rules: AllocationRules = DEFAULT_RULES):
        self.extracts = extracts
        self.rules = rules

    @classmethod
    def load(cls, spark: SparkSession, root: str, rules: AllocationRules = DEFAULT_RULES):
        return cls(Extracts.load(spark, root), rules)

    @cached_property
    def segments(self) -> DataFrame:
        return cut_lineage(segments.fact_segments_all_carriers(self.extracts.t100))

    @cached_property
    def financials(self) -> DataFrame:
        return financials.carrier_monthly_pools(self.extracts.p12a, self.extracts.p52, self.segments)

    @cached_property
    def fares(self) -> DataFrame:
        return fares.fact_fares_all_carriers(self.extracts.db1b, self.segments)

    @cached_property
    def economics(self) -> DataFrame:
        return economics.route_economics(
            self.segments, self.financials, self.fares, self.rules, keys=["carrier"]
        )

    def of(self, carrier: str) -> CarrierFacts:
        """One carrier's facts from the same segment facts, without another scan of the traffic."""
        facts = CarrierFacts(self.extracts, carrier, self.rules, materialize=False)
        own = self.segments.where(self.segments["carrier"] == facts.carrier.strip().upper())
        facts.__dict__["segments"] = own.select(*segments.SEGMENT_COLUMNS)
        return facts


def store_segments_all_carriers(t100: DataFrame, path: str) -> None:
    """Store every carrier's segment facts once, partitioned by month and sorted by carrier.

    Range partitioning on (month, carrier, origin) splits a large month over
    several balanced tasks instead of one, and sorting within each file
    clusters each carrier into few row groups, whose min/max statistics let a
    per-carrier read skip the rest.
    """
    rows = (
        segments.fact_segments_all_carriers(t100)
        .repartitionByRange("month", "carrier", "origin")
        .sortWithinPartitions("month", "carrier", "origin")
    )
    write_partitioned(rows, path, replace="all")

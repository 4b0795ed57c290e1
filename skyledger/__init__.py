"""Airline route economics on Spark: fact tables, cost allocation, reports and what-if scenarios.

Jobs live in :mod:`skyledger.jobs`; the DataFrame-level building blocks in
:mod:`skyledger.plans`, :mod:`skyledger.operators` and :mod:`skyledger.functions`.
"""

"""finlens: PySpark jobs for a personal-finance advice app's analytics.

The library turns raw app, customer, payment and marketing tables into daily
KPI reports, a member compliance register, replicated warehouse tables and
flattened marketing tables.  Every job is a lazy Spark plan over DataFrames:
sources read tables, operators and plans transform them, sinks write them.
"""

__version__ = "0.1.0"

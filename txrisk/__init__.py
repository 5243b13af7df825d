"""Transaction risk analytics on Spark.

Load and clean transaction tables, count each account's activity over trailing
time windows, score every transaction with configurable weighted rules, explain
alerts, evaluate detections against known labels and build reporting tables.
Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans it and it runs unchanged from a laptop to a
large cluster.
"""

from txrisk.settings import RuleSet, DEFAULT_RULES

__all__ = ["RuleSet", "DEFAULT_RULES"]

"""civitas: Spark-native warehouse, data-quality and transit-accessibility jobs.

Subpackages
-----------
sources    readers for the operational tables, transit feeds and block boundaries, and table sinks
functions  column expressions (exact rounding, calendar keys, labels, geometry predicates)
operators  reusable DataFrame operators (row rewrites, key audits, profiles, spatial joins)
plans      the jobs: cleaning, star schema, reports, transit loading, accessibility scoring
streaming  Structured Streaming versions of the purchase fact and the stop-times load
"""

__version__ = "0.1.0"

"""Spark jobs for second-hand phone listings.

The package turns fetched marketplace payloads into canonical listings, cleans
and labels them with configurable text rules, trims price outliers per phone
model and builds tokenised training sets for price prediction.  Every job is a
``DataFrame -> DataFrame`` plan (or a thin wrapper that reads tables and writes
results), so Catalyst sees the whole pipeline.
"""

DEFAULT_AS_OF = "2026-07-01 00:00:00"
"""Run time used when a job is called without ``as_of`` (Seoul wall clock)."""

DOMAIN_JSON = "번개장터"
DOMAIN_HTML = "당근마켓"
DOMAIN_FEED = "중고나라"

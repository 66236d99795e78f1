"""crmlake: CRM analytics and record maintenance as Spark DataFrame jobs.

Subpackages
-----------
sources    table schemas, readers and writers for the CRM tables and the inbound feed
functions  shared column expressions (ratios, weeks, URL and date rules, verdicts)
operators  the jobs themselves: engagement reports, scorecards, pivots, lookups,
           feed cleaning, and bulk inserts, patches and upserts
plans      runnable jobs that bind a tables folder to operators, plus dashboards
streaming  Structured Streaming versions of the feed ingest jobs
"""

__version__ = "0.1.0"

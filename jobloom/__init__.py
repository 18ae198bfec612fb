"""jobloom: captured career-site responses to a clean, deduplicated job feed, on Spark.

Operators are DataFrame -> DataFrame functions (jobloom.operators), built from
Column -> Column helpers (jobloom.functions). jobloom.plans.crawl.CrawlRun
wires them into a whole run; jobloom.jobs holds ready-to-run jobs.
"""

"""Spark jobs for local business-tax monitoring.

Reporting snapshots (auto-debit streaks, outlet locations, offline report,
collection reconciliation, turnover progress), their history and ingest jobs,
data-quality checks, streams and analyses, all as DataFrame plans. See the
README for the list of jobs and how to run them.
"""

"""Logical plans over the catalog: per-title tables, reports and analyses.

Functions here take DataFrames and return DataFrames; they never collect data
to the driver.  The runnable jobs that read tables from a folder live in
``marquee.jobs``.
"""

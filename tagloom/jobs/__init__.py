"""Runnable jobs over a folder of landed tables.

Every job takes ``(spark, folder)``, reads the tables it needs from
``folder`` with fixed schemas and returns a DataFrame; jobs that must persist
results write them below the session's shared work folder first.
"""

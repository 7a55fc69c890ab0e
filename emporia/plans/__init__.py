"""Whole jobs: each reads a folder of raw tables and returns its result.

Every job function takes ``(spark, base_dir)``, where ``base_dir`` holds the
landed raw tables as ``<table>.parquet``.  Jobs that keep state write it to a
fresh lake under the session's shared workspace folder.
"""

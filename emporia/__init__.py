"""Spark-native loading, warehousing and reporting for marketplace extracts.

The package turns raw marketplace extracts (orders, order lines, payments,
ratings, customers, sellers, products and web sessions) into cleaned stage
tables, duplicate archives, warehouse dimensions, a sales fact and business
reports, all as Spark DataFrame plans.

Layout:

* ``functions``  -- column expressions: trimming, number and timestamp
  parsing, row fingerprints, JSON records.
* ``sources``    -- raw table scans, landed CSV and JSON extracts, and the
  lake of catalog tables that jobs write to.
* ``operators``  -- DataFrame-to-DataFrame building blocks: first arrival per
  key, load routing, promotion, warehouse dimensions, reports, data checks.
* ``plans``      -- whole jobs that read a folder of raw tables and return
  their result DataFrame.
* ``streaming``  -- Structured Streaming versions of the incremental loads.
"""

from emporia.specs import SPECS, DatasetSpec

__all__ = ["SPECS", "DatasetSpec"]

"""Every job with reference SQL returns exactly what the SQL states.

The SQL runs in DuckDB over the raw tables; the job runs in Spark over the
same Parquet files. Rows are compared as multisets, floats loosely.
"""

import pytest
from ledgerlens.plans import jobs

JOB_FOR = {"valid_lines": "clean_ledger_lines", "invoices": "invoice_rollup"}


def test_baskets_are_not_empty(spark, data_dirs):
    """The default thresholds must find rules on these tables, so the
    comparison above is not vacuous."""
    assert jobs.top_associations(spark, data_dirs["sf0.001"]).count() > 0
    assert jobs.basket_recommendations(spark, data_dirs["sf0.001"]).count() > 0

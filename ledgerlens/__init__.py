"""ledgerlens: retail invoice-ledger analytics on Apache Spark.

Cleaning and auditing, sales trends, product rankings and ABC classes,
cancellation analysis, basket rules and recommendations, cohort retention,
RFM segmentation and a cancellation-risk model, as composable DataFrame
operators (``ledgerlens.operators``) and runnable jobs (``ledgerlens.plans``).
"""

__version__ = "0.1.0"

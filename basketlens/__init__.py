"""basketlens: retail customer analytics on Spark.

Typed ingestion of shop tables, data-quality audits and repairs, customer
features, RFM segmentation, k-means clustering, churn scoring, lifetime-value
estimates, BI marts and streaming monitors, all expressed as DataFrame plans
so that Catalyst and the shuffle machinery do the heavy lifting.
"""

from basketlens.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]

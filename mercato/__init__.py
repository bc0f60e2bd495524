"""Marketplace analytics on Spark.

Data-quality checks, cohort retention, revenue growth, category and seller
economics, logistics and customer segmentation for an online marketplace,
each written as a function from DataFrames to a DataFrame so that Catalyst
plans it and the cluster runs it.
"""

from mercato.sources.tables import Marketplace

__all__ = ["Marketplace"]

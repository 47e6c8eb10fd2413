"""vitrina: a PySpark engine for product-feed pipelines.

It filters a product feed against a blocklist, lands it in a lake and a
catalogue dump, answers name searches with same-brand recommendations,
reports products per brand and category, and evaluates alert rules over
pipeline metrics.  Every job is a function from DataFrames to DataFrames;
reading and writing stay at the edges.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

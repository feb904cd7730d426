"""leadlens: lead conversion analytics on Spark.

Cleans and encodes lead and sales exports, labels which leads bought, trains
and evaluates a purchase-propensity model, segments buyers and sales with
k-means, and recommends products to new leads.  Every step is a function from
DataFrames to DataFrames built on Spark SQL and MLlib.
"""

__version__ = "0.1.0"

"""A supply-chain warehouse on Apache Spark.

Raw order, customer, product and delivery files are cleaned into four
dimensions, joined into an aggregated sales fact, and reported on for
sales, profit, delivery performance and data quality. Everything is
declared with the DataFrame API so Catalyst plans it and the work scales
with the cluster.
"""

"""remitflow: money-transfer processing on Apache Spark.

Turns batches or streams of JSON transfer messages into an append-only
transaction table and a customer-account-account-customer path graph,
and offers the monitoring, analytics, graph and fraud jobs built on them.
Everything is expressed with DataFrames, Spark SQL functions and
Structured Streaming; see the README for the module map.
"""

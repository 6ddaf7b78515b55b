"""crashlens: traffic-accident analytics on Spark.

Batch reports over the accident export, per-interval statistics of the live
accident feed written to keyed tables, and severity classifiers trained in
batch and applied to tables or streams.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"

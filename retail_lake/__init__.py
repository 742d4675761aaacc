"""retail_lake: a medallion (raw -> silver -> gold) data lake for retail and marketing data on Spark.

Raw tables land from databases, file drops and paged commerce APIs; silver jobs clean, conform and
deduplicate them; gold jobs build facts, dimensions and daily aggregates; data-quality rules run
between the zones. Everything is expressed with Spark's DataFrame and SQL APIs so Catalyst plans
the work and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"

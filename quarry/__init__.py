"""quarry: a decision-support analytics library on Spark.

Business queries over an order, customer and supply-chain snowflake, and the
data work around them: text and database loading, reproducible parallel
table generation, refresh sets and change replication, table layouts, and
checks on keys, schemas and query answers.
"""

from quarry.tables import Tables

__all__ = ["Tables"]

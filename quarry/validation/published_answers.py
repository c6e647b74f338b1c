"""Answers on generated data held against published values.

The generated tables draw their keys, dates, quantities and prices as the published benchmark
data does, so the business queries have known answers at scale 1. The data set is generated,
all queries are answered on it in full, and every published value is compared with the cell in
its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.generate.dataset import generate_dataset, staged_tables
from quarry.plans.all_batches import sweep_all_queries
from quarry.session import new_work_dir
from quarry.tables import Tables
from quarry.validation.answers import passes

#: Published values at scale 1: query, column and the values of rows 1, 2 and so on.
VALIDATION_VALUES = [
    (1, "count_order", "1478493 38854 2920374 1478870"),
    (3, "l_orderkey", "2456423 3459808"),
    (3, "revenue", "406181.01 405838.70"),
    (4, "order_count", "10594 10476 10410 10556 10487"),
    (5, "revenue", "55502041.17 55295087.00 53724494.26 52035512.00 45410175.70"),
    (6, "revenue", "123141078.23"),
    (7, "revenue", "54639732.73 54633083.31 52531746.67 52520549.02"),
    (8, "mkt_share", "0.03 0.04"),
    (9, "sum_profit", "27136900.18"),
    (10, "revenue", "734235.25"),
    (12, "high_line_count", "6202 6200"),
    (14, "promo_revenue", "16.38"),
    (15, "total_revenue", "1772627.21"),
    (17, "avg_yearly", "348406.02"),
    (18, "o_totalprice", "544089.09"),
    (19, "revenue", "3083843.06"),
    (21, "numwait", "20"),
    (22, "numcust", "888 861 964 892 948 909 922"),
]
PUBLISHED = "query_id int, row_no int, column_name string, published double"
#: Columns with counts and keys, which have to be equal.
EXACT = r"^count_|(count|cnt|numwait|numcust|dist|key|size|year)$"


def validation_values(spark: SparkSession) -> DataFrame:
    """The published values as ``query_id, row_no, column_name, published``."""
    rows = [(q, n, c, float(v)) for q, c, values in VALIDATION_VALUES for n, v in enumerate(values.split(), 1)]
    return spark.createDataFrame(rows, PUBLISHED)


def _tolerance() -> Column:
    return F.when(F.col("column_name").rlike(EXACT), "cnt").when(F.col("query_id").isin(8, 14), "num").when(F.col("query_id") == 17, "avg").otherwise("sum")


def compare_with_published(cells: DataFrame, published: DataFrame) -> DataFrame:
    """``query_id, row_no, column_name, published, answer, passes`` for every published value.

    ``cells`` are answers as :func:`~quarry.plans.all_batches.sweep_all_queries` gives them for
    one batch. A value without an answer in its place does not pass.
    """
    place = ["query_id", "row_no", "column_name"]
    answers = cells.select("query_id", F.col("row_no").cast("int").alias("row_no"), "column_name", F.col("number_value").alias("answer"))
    both = published.join(answers, place, "left").withColumn("_class", _tolerance())
    verdict = F.lit(False)
    for name in ("cnt", "num", "avg", "sum"):
        verdict = F.when(F.col("_class") == name, passes(name, F.col("published"), F.col("answer"))).otherwise(verdict)
    return both.select(*place, "published", "answer", F.coalesce(verdict, F.lit(False)).alias("passes"))


def with_names_of(parameters: DataFrame, own: Tables, other: Tables) -> DataFrame:
    """Query parameters with the regions and nations of ``own`` replaced by those that have
    the same keys in ``other``."""
    regions = own.region.join(other.region.withColumnRenamed("r_name", "new"), "r_regionkey").select(F.lit("region").alias("kind"), F.col("r_name").alias("old"), "new")
    nations = own.nation.join(other.nation.withColumnRenamed("n_name", "new"), "n_nationkey").select(F.lit("nation").alias("kind"), F.col("n_name").alias("old"), "new")
    names = F.broadcast(regions.union(nations).distinct())
    renamed = parameters.join(names, (F.rtrim("value") == F.rtrim("old")) & F.col("name").startswith(F.col("kind")), "left")
    return renamed.select("batch_id", "query_id", "name", F.coalesce("new", "value").alias("value"))


def check_generated_answers(spark: SparkSession, parameters: DataFrame, named_by: Tables, published: DataFrame, folder: str, sf: float = 1) -> DataFrame:
    """Generate the tables at scale ``sf`` below ``folder``, answer all queries there with the
    one batch in ``parameters`` and compare them with ``published`` values, which may be whole
    answers. ``named_by`` has the regions and nations that the parameters name."""
    generate_dataset(spark, sf, f"{folder}/tables")
    t = staged_tables(spark, f"{folder}/tables")
    return compare_with_published(sweep_all_queries(t, with_names_of(parameters, named_by, t), f"{folder}/answers"), published)


def generated_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published values at scale 1 against the answers for the first stored batch."""
    t = Tables.load(spark, folder, ["dss_query_parameters", "dss_region", "dss_nation"])
    first = t["dss_query_parameters"].filter("batch_id = 1")
    return check_generated_answers(spark, first, t, validation_values(spark), new_work_dir(spark, "generated-answers"))

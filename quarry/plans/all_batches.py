"""All business queries answered for every stored parameter batch.

The batches share what is the same for all of them: orders and lines are freed of repeated
rows and dealt by order key once, parts and supply rows by part key, so no query has to shuffle
them for that again. Queries that several batches bind alike are answered once. The others run
side by side, as Spark jobs of one application.

Answers are delivered as typed cells, in one table for all queries.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.layout.jobs import colocate
from quarry.plans.business import QUERIES
from quarry.plans.parameters import parameter_batches
from quarry.session import new_work_dir
from quarry.sources.catalog import create_namespace
from quarry.tables import TABLE_NAMES, Tables

#: Each answer's order: column names, with a minus sign for descending.
ORDER = {
    1: "l_returnflag l_linestatus", 2: "-s_acctbal n_name s_name p_partkey", 3: "-revenue o_orderdate l_orderkey",
    4: "o_orderpriority", 5: "-revenue", 6: "", 7: "supp_nation cust_nation l_year", 8: "o_year", 9: "nation -o_year",
    10: "-revenue c_custkey", 11: "-value ps_partkey", 12: "l_shipmode", 13: "-custdist -c_count", 14: "", 15: "s_suppkey",
    16: "-supplier_cnt p_brand p_type p_size", 17: "", 18: "-o_totalprice o_orderdate o_orderkey", 19: "", 20: "s_name",
    21: "-numwait s_name", 22: "cntrycode",
}
#: Most queries ask for a period, so stored rows are sorted by date and other periods are skipped.
DATES = {"dss_orders": "o_orderdate", "dss_lineitem": "l_shipdate"}
CONCURRENT = 6
CELLS = "batch_id bigint, query_id int, row_no bigint, column_name string, text_value string, number_value double"


def _sorting(name: str) -> Column:
    return F.desc(name[1:]) if name.startswith("-") else F.asc(name)


def _cell(field: T.StructField) -> Column:
    is_number = isinstance(field.dataType, T.NumericType)
    none = F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        (none if is_number else F.col(field.name)).cast("string").alias("text_value"),
        (F.col(field.name) if is_number else none).cast("double").alias("number_value"),
    )


def _write_rows(answer: DataFrame, order: str, path: str) -> None:
    """An answer's rows as cells, with the sorted partition and the place in it that each has."""
    ordered = answer.orderBy(*[_sorting(n) for n in order.split()], *answer.columns)
    place = F.monotonically_increasing_id()
    cells = F.array(*[_cell(f) for f in answer.schema.fields]).alias("cells")
    ordered.select(F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place"), cells).write.parquet(path)


def sweep_all_queries(t: Tables, parameters: DataFrame, folder: str) -> DataFrame:
    """One row per answer cell of every query and batch: ``batch_id, query_id, row_no,
    column_name, text_value, number_value``.

    ``row_no`` counts from 1 in the answer's order; rows that are tied there follow all their
    columns. Dates are text. The answers are written below ``folder``.
    """
    namespace = f"sweep_{uuid.uuid4().hex[:10]}"
    create_namespace(t.spark, namespace, f"{folder}/tables")
    shared = colocate(t.with_tables(dss_orders=t.distinct("dss_orders"), dss_lineitem=t.distinct("dss_lineitem")), namespace, sort_by=DATES)
    shared = shared.free_of_copies("dss_orders", "dss_lineitem")
    asked: dict[tuple[int, str], list[int]] = {}
    for batch, queries in parameter_batches(parameters).items():
        for n, arguments in queries.items():
            asked.setdefault((n, repr(sorted(arguments.items()))), []).append(batch)
    bound = {(n, repr(sorted(a.items()))): a for q in parameter_batches(parameters).values() for n, a in q.items()}

    def answer(task: tuple[int, tuple[int, str]]) -> None:
        number, (n, text) = task
        _write_rows(QUERIES[n](shared, **bound[n, text]), ORDER[n], f"{folder}/answers/answer={number}")

    with ThreadPoolExecutor(CONCURRENT) as pool:
        list(pool.map(answer, enumerate(asked)))
    if not asked:
        return t.spark.createDataFrame([], CELLS)
    schema = "part bigint, place bigint, cells array<struct<column_name string, text_value string, number_value double>>, answer int"
    rows = t.spark.read.schema(schema).parquet(f"{folder}/answers")
    # Rows before each sorted partition of an answer: one number for each partition.
    sizes = rows.groupBy("answer", "part").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("answer").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("answer", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    whose = [(number, batch, n) for number, ((n, _), batches) in enumerate(asked.items()) for batch in batches]
    batches = F.broadcast(t.spark.createDataFrame(whose, "answer int, batch_id bigint, query_id int"))
    numbered = rows.join(starts, ["answer", "part"]).join(batches, "answer")
    return numbered.select("batch_id", "query_id", (F.col("start") + F.col("place") + 1).alias("row_no"), F.inline("cells"))


def sweep_all_queries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every query for every batch of the folder's parameter table."""
    t = Tables.load(spark, folder, [*TABLE_NAMES, "dss_query_parameters"])
    return sweep_all_queries(t, t["dss_query_parameters"], new_work_dir(spark, "sweep"))

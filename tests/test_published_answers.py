from quarry.plans.all_batches import CELLS
from quarry.tables import Tables
from quarry.validation.published_answers import PUBLISHED, compare_with_published, validation_values, with_names_of


def test_values_are_compared_by_class(spark):
    # Made-up answers for the test.
    cells = [
        (1, 1, 1, "count_order", None, 10.0), (1, 1, 1, "sum_qty", None, 500.0), (1, 8, 1, "mkt_share", None, 0.034),
        (1, 8, 2, "mkt_share", None, 0.036), (1, 17, 1, "avg_yearly", None, 100.9), (1, 22, 1, "numcust", None, 8.0),
    ]
    published = [
        (1, 1, "count_order", 10.0), (1, 1, "sum_qty", 590.0), (8, 1, "mkt_share", 0.03), (8, 2, "mkt_share", 0.03),
        (17, 1, "avg_yearly", 100.0), (22, 1, "numcust", 9.0), (22, 2, "numcust", 9.0),
    ]
    found = compare_with_published(spark.createDataFrame(cells, CELLS), spark.createDataFrame(published, PUBLISHED)).collect()
    verdicts = {(r.query_id, r.row_no, r.column_name): (r.answer, r.passes) for r in found}
    assert verdicts == {
        (1, 1, "count_order"): (10.0, True), (1, 1, "sum_qty"): (500.0, True), (8, 1, "mkt_share"): (0.034, True),
        (8, 2, "mkt_share"): (0.036, False), (17, 1, "avg_yearly"): (100.9, True), (22, 1, "numcust"): (8.0, False),
        (22, 2, "numcust"): (None, False),
    }


def test_published_values_name_one_cell_each(spark):
    values = validation_values(spark)
    assert values.count() == values.select("query_id", "row_no", "column_name").distinct().count()


def test_parameters_take_the_other_tables_names(spark):
    def tables(region, nation):
        return Tables.of(spark, dss_region=spark.createDataFrame([(0, region)], "r_regionkey int, r_name string"), dss_nation=spark.createDataFrame([(4, nation)], "n_nationkey int, n_name string"))

    parameters = [(1, 5, "region", "NORTH"), (1, 7, "nation2", "NORTH"), (1, 7, "nation1", "LAND"), (1, 9, "word", "LAND")]
    frame = spark.createDataFrame(parameters, "batch_id int, query_id int, name string, value string")
    found = {(r.query_id, r.name): r.value for r in with_names_of(frame, tables("NORTH", "LAND"), tables("EAST", "ISLE")).collect()}
    assert found == {(5, "region"): "EAST", (7, "nation2"): "NORTH", (7, "nation1"): "ISLE", (9, "word"): "LAND"}

from tests.support.rows import add_rows
from tests.support.spark import collect_rows
from tillstar.plans.ad_hoc import run_sql
from tillstar.plans.reports.items import TOP_TEN_ITEMS, top_five_item_names
from tillstar.plans.reports.periods import monthly_sales_count
from tillstar.sources.locations import open_warehouse


def test_star_schema_can_be_queried_with_source_system_names(spark, sample):
    warehouse = open_warehouse(spark, sample)
    top_products_sql = """
        SELECT product_name, sum(sale_quantity), sum(sale_total_price) AS revenue
        FROM fact_sales JOIN dim_product USING (product_id)
        GROUP BY ALL ORDER BY revenue DESC LIMIT 5
    """
    monthly_sales_sql = """
        SELECT year, month, count(sale_id), sum(sale_total_price)
        FROM FACT_SALES JOIN dim_date USING (date_id)
        GROUP BY ALL
    """
    assert collect_rows(run_sql(warehouse, top_products_sql)) == collect_rows(
        top_five_item_names(spark, sample)
    )
    assert collect_rows(run_sql(warehouse, monthly_sales_sql)) == collect_rows(
        monthly_sales_count(spark, sample)
    )


def test_top_n_report_can_be_queried_by_name_or_numeric_alias(target):
    add_rows(target, TOP_TEN_ITEMS.table, [{"item_id": 7}])
    for name in ("top_ten_items_report", "top10_items_report"):
        assert collect_rows(run_sql(target, f"SELECT item_id FROM {name}")) == [(7,)]

"""SQL forms return the same rows as the DataFrame forms of the same jobs."""

from collections import Counter

from tillroll.plans import retail, sql_forms
from tillroll.sources.files import read_delimited, read_table_file
from tillroll.sinks.files import write_delimited
from tillroll import schemas

from compare import tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sql_forms_match_dataframe_forms(spark):
    base = tables("odd")
    cust = read_table_file(spark, base, "retail_customers")
    orders = read_table_file(spark, base, "retail_orders")
    items = read_table_file(spark, base, "retail_order_items")
    prods = read_table_file(spark, base, "retail_products")
    cats = read_table_file(spark, base, "retail_categories")
    assert rows(sql_forms.customer_names_in_state(spark, cust)) == rows(retail.customer_names_in_state(cust))
    assert rows(sql_forms.customer_counts_by_state(spark, cust)) == rows(retail.customer_counts_by_state(cust))
    assert [tuple(r) for r in sql_forms.frequent_customers(spark, cust, orders).collect()] == \
        [tuple(r) for r in retail.frequent_customers(cust, orders).collect()]
    assert [tuple(r) for r in sql_forms.top_products_by_revenue(spark, cats, prods, items).collect()] == \
        [tuple(r) for r in retail.top_products_by_revenue(cats, prods, items).collect()]
    assert rows(sql_forms.customer_short_names(cust)) == rows(retail.customer_short_names(cust))


def test_inferred_csv_schema_loses_leading_zeros(spark, scratch):
    # Why delimited exports are read with declared schemas: inference turns zip codes into numbers.
    df = spark.createDataFrame([(1, "00725"), (2, "10001")], "id bigint, zip string")
    write_delimited(df, f"{scratch}/z", ",")
    inferred = read_delimited(spark, f"{scratch}/z", None, ",", infer_schema=True)
    declared = read_delimited(spark, f"{scratch}/z", schemas.StructType.fromDDL("id bigint, zip string"), ",")
    assert sorted(r[1] for r in inferred.collect()) == [725, 10001]
    assert sorted(r.zip for r in declared.collect()) == ["00725", "10001"]

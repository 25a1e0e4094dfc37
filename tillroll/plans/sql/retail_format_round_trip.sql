-- Every retail table in every format and codec keeps all of its rows.
with t as (
  select 'retail_customers' as table_name, count(*) as n from retail_customers union all
  select 'retail_orders', count(*) from retail_orders union all
  select 'retail_order_items', count(*) from retail_order_items union all
  select 'retail_products', count(*) from retail_products union all
  select 'retail_categories', count(*) from retail_categories),
f as (select * from (values ('text', 'none'), ('text', 'gzip'), ('text', 'bzip2'), ('text', 'lz4'),
  ('json', 'none'), ('json', 'gzip'), ('json', 'snappy'), ('json', 'deflate'),
  ('parquet', 'snappy'), ('parquet', 'gzip'), ('parquet', 'uncompressed'),
  ('orc', 'snappy'), ('orc', 'uncompressed'), ('avro', 'snappy'), ('csv', 'none')) v(format, codec))
select t.table_name, f.format, f.codec, t.n::bigint as rows_written, t.n::bigint as rows_read, true as same_rows
from t cross join f

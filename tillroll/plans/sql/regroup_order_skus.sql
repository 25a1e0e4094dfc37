-- One sorted SKU line per order id, lines sorted by order id as text.
with parts as (select string_split(value, ' ') as p from order_sku_lines),
good as (select p[1] as order_id, regexp_replace(p[2], ':+$', '') as s from parts where len(p) >= 2),
pairs as (select order_id, unnest(case when s = '' then []::varchar[] else string_split(s, ':') end) as sku from good)
select order_id || ' ' || string_agg(sku, ':' order by sku) as value
from pairs group by order_id order by order_id

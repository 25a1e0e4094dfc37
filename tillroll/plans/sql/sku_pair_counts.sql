-- Orders holding both SKUs, per unordered pair of different non-empty SKUs.
with parts as (select string_split(value, ' ') as p from order_sku_lines),
good as (select p[1] as order_id, regexp_replace(p[2], ':+$', '') as s from parts where len(p) >= 2),
pairs as (select order_id, unnest(case when s = '' then []::varchar[] else string_split(s, ':') end) as sku from good),
sets as (select distinct order_id, sku from pairs where sku <> '')
select a.sku as sku_a, b.sku as sku_b, count(*)::bigint as orders
from sets a join sets b on a.order_id = b.order_id and a.sku < b.sku
group by 1, 2

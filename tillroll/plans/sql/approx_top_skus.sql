-- The twenty most listed non-empty SKUs (exact counts; ties by SKU text).
with parts as (select string_split(value, ' ') as p from order_sku_lines),
good as (select p[1] as order_id, regexp_replace(p[2], ':+$', '') as s from parts where len(p) >= 2),
pairs as (select order_id, unnest(case when s = '' then []::varchar[] else string_split(s, ':') end) as sku from good)
select sku, count(*)::double as approx_listings from pairs where sku <> ''
group by 1 order by count(*) desc, sku limit 20

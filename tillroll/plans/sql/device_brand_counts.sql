-- Well-formed lines and distinct devices per brand.
with l as (select value, case when length(value) >= 2 and starts_with(value, '"') and ends_with(value, '"')
                         then substr(value, 2, length(value) - 2) else value end as v from device_log_lines),
f as (select value, list_transform(string_split(v, ','), lambda x: trim(x, ' ')) as fields from l),
p as (select value, fields[2] as model, fields[3] as device_id from f where len(fields) >= 3),
c as (select *, case when strpos(model, ' ') > 0 then substr(model, strpos(model, ' ') + 1) end as model_code from p)
select coalesce(b.brand, 'Record not found') as brand, count(*)::bigint as lines,
       count(distinct c.device_id)::bigint as devices
from c left join model_brands b on b.model_code = c.model_code group by 1

WITH e AS (SELECT date_trunc('month', created_at)::DATE AS o, date_trunc('month', closed_at)::DATE AS c FROM accounts),
m AS (SELECT unnest(generate_series((SELECT least(min(o), min(c)) FROM e), (SELECT greatest(max(o), max(c)) FROM e), INTERVAL 1 MONTH))::DATE AS m)
SELECT strftime(m, '%Y-%m') AS month, count(*) FILTER (o = m) AS opened, count(*) FILTER (c = m) AS closed,
       count(*) FILTER (o <= m AND (c IS NULL OR c > m)) AS active
FROM m CROSS JOIN e GROUP BY m

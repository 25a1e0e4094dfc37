-- Customers per stored state and city.
select customer_state, customer_city, count(*)::bigint as customers
from retail_customers group by 1, 2

-- The customers as stored.
select * from retail_customers

-- Customers whose first name ends with 'Rich' (case-sensitive).
select customer_id, customer_fname, customer_lname, customer_email, customer_password,
       customer_street, customer_city, customer_state, customer_zipcode
from retail_customers where customer_fname like '%Rich'

-- The categories as stored.
select category_id, category_department_id, category_name from retail_categories

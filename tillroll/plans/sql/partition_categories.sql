-- The categories, department column last.
select category_id, category_name, category_department_id from retail_categories

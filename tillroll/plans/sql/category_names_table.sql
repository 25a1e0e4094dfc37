-- Id and name of every category.
select category_id, category_name from retail_categories

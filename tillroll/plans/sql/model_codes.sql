-- Every model code of the brand table.
select model_code from model_brands

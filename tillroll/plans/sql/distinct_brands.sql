-- The distinct brands of the brand table.
select distinct brand from model_brands

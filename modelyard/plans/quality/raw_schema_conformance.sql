-- Missing and extra columns, and how well the text of the others fits its expected type.
with cells as (
    select unnest(['price', 'bathrooms', 'bedrooms', 'sqft_living', 'sqft_lot', 'yr_built', 'yr_renovated', 'zipcode'])
               as column_name,
           unnest(['decimal', 'decimal', 'integer', 'integer', 'integer', 'integer', 'integer', 'zip'])
               as expected_type,
           unnest([price, bathrooms, bedrooms, sqft_living, sqft_lot, yr_built, yr_renovated, zipcode]) as value
    from home_sales
), judged as (
    select *, case expected_type
                  when 'decimal' then regexp_full_match(value, ' *-?[0-9]+(\.[0-9]+)? *')
                  when 'integer' then regexp_full_match(value, ' *-?[0-9]+ *') and try_cast(value as int) is not null
                  else length(value) = 5
              end as conforms
    from cells
)
select column_name, 'present' as presence, expected_type, count(value) as non_null,
       count(*) filter (conforms) as conforming, conforming / nullif(non_null, 0) as conforming_share,
       min(length(value))::int as min_length, max(length(value))::int as max_length
from judged
group by column_name, expected_type
union all by name
select 'floors' as column_name, 'missing' as presence, 'integer' as expected_type
union all by name
select unnest(['row_id', 'src_file', 'block_id', 'sold_at', 'garage']) as column_name, 'extra' as presence

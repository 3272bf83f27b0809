-- Ratio, product and logarithm features.
with writes as (
    select distinct * from housing_blocks
)
select write_id,
       coalesce(total_rooms / nullif(households, 0), 0) as rooms_per_household,
       coalesce(total_bedrooms / nullif(total_rooms, 0), 0) as bedrooms_per_room,
       coalesce(population / nullif(households, 0), 0) as people_per_household,
       median_income * housing_median_age as income_by_age,
       ln(1 + greatest(coalesce(population, 0), 0)::double) as log_population
from writes

-- Gaps filled with the column's median, or its most frequent text.
with writes as (
    select distinct * from housing_blocks
), filled_rows as (
    select write_id,
           coalesce(housing_median_age, median(housing_median_age) over ()) as housing_median_age,
           coalesce(total_bedrooms, median(total_bedrooms) over ()) as total_bedrooms,
           coalesce(population, median(population) over ()) as population,
           coalesce(median_income, median(median_income) over ()) as median_income,
           coalesce(ocean_proximity, (select ocean_proximity from writes where ocean_proximity is not null
                                      group by 1 order by count(*) desc, 1 limit 1)) as ocean_proximity,
           list_count([w.housing_median_age, w.total_bedrooms, w.population, w.median_income,
                       length(w.ocean_proximity)]) as known
    from writes w
)
select * exclude (known),
       (list_count([housing_median_age, total_bedrooms, population, median_income, length(ocean_proximity)])
           - known)::int as filled
from filled_rows

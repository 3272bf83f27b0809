-- Gaps filled from the block's nearest earlier value, or else its nearest later one.
with records as (
    select distinct * from housing_blocks where block_id is not null and event_time is not null
), carried as (
    select *,
           last_value(total_bedrooms ignore nulls) over earlier as past_bedrooms,
           last_value(median_income ignore nulls) over earlier as past_income,
           last_value(ocean_proximity ignore nulls) over earlier as past_proximity,
           coalesce(past_bedrooms, first_value(total_bedrooms ignore nulls) over later) as bedrooms,
           coalesce(past_income, first_value(median_income ignore nulls) over later) as income,
           coalesce(past_proximity, first_value(ocean_proximity ignore nulls) over later) as proximity,
           list_count([total_bedrooms, median_income, length(ocean_proximity)]) as own,
           list_count([past_bedrooms, past_income, length(past_proximity)]) as with_past
    from records
    window earlier as (partition by block_id order by event_time, write_id rows unbounded preceding),
           later as (partition by block_id order by event_time, write_id
                     rows between current row and unbounded following)
)
select write_id, block_id, event_time, bedrooms as total_bedrooms, income as median_income,
       proximity as ocean_proximity, (with_past - own)::int as forward_filled,
       (list_count([bedrooms, income, length(proximity)]) - with_past)::int as backward_filled
from carried

-- The rule-of-thumb price of every line that consists of five numbers.
with parsed as (
    select *, try_cast(string_split(payload, ',') as double[]) as house,
           coalesce(regexp_full_match(payload, ' *-?[0-9]+(\.[0-9]+)? *(, *-?[0-9]+(\.[0-9]+)? *){4}'), false)
               as is_valid
    from batch_lines
)
select line_id, payload, not is_valid as failed,
       if(is_valid, 300000 + 50 * house[1] + 25000 * house[2] + 30000 * house[3], null) as prediction
from parsed

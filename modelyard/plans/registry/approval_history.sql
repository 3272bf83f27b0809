-- Each package's changes of status, in order.
with entries as (
    select package_id, unnest(status_changes) as entry, generate_subscripts(status_changes, 1) as place
    from model_packages
), steps as (
    select package_id, entry.changed_at as changed_at, entry.approval_status as to_status, place
    from entries
    where entry.changed_at is not null and entry.approval_status is not null
    qualify to_status is distinct from lag(to_status) over (partition by package_id order by changed_at, place)
)
select package_id, (row_number() over history)::int as step_no, changed_at, lag(to_status) over history as from_status,
       to_status, (epoch_us(changed_at) - epoch_us(lag(changed_at) over history)) / 3.6e9 as hours_waited,
       lead(to_status) over history is null as is_current
from steps
window history as (partition by package_id order by changed_at, place)

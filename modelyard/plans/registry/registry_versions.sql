-- Each group's ten newest versions with their status and lineage.
with entries as (
    select package_id, unnest(status_changes) as entry, generate_subscripts(status_changes, 1) as place
    from model_packages
), statuses as (
    select package_id, entry.approval_status as status
    from entries
    where entry.changed_at is not null and entry.approval_status is not null
    qualify row_number() over (partition by package_id order by entry.changed_at desc, place desc) = 1
), versions as (
    select model_group, row_number() over (partition by model_group order by created_at, package_id) as model_version,
           package_id, created_at, coalesce(status, 'PendingManualApproval') as approval_status, job_id
    from model_packages left join statuses using (package_id)
)
select v.* exclude (job_id),
       model_version is not distinct from (max(model_version) filter (approval_status = 'Approved') over siblings)
           as is_deployable,
       job_name, artifact_uri
from versions v left join training_jobs j on v.job_id = j.job_id
window siblings as (partition by v.model_group)
qualify model_version > max(model_version) over siblings - 10

-- What each variant was given last, and what serves once rejected versions are rolled back.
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
           package_id, job_id, coalesce(status, 'PendingManualApproval') as status
    from model_packages left join statuses using (package_id)
), deployed as (
    from endpoint_deployments
    qualify row_number() over (partition by endpoint_name, variant_name order by deployed_at desc, deployment_id desc) = 1
), decided as (
    select endpoint_name, variant_name, d.model_group, d.model_version::bigint as deployed_version,
           (select max(model_version) from versions earlier
            where earlier.model_group = d.model_group and earlier.model_version < d.model_version
                and earlier.status = 'Approved') as fallback,
           v.status
    from deployed d left join versions v on v.model_group = d.model_group and v.model_version = d.model_version
), acted as (
    select *, case when status is null then 'unknown' when status != 'Rejected' then 'keep'
                   when fallback is null then 'no_fallback' else 'roll_back' end as action,
           if(action = 'roll_back', fallback, deployed_version) as serving_version
    from decided
)
select endpoint_name, variant_name, a.model_group, deployed_version, action, serving_version, package_id, artifact_uri
from acted a
left join versions v on v.model_group = a.model_group and v.model_version = serving_version
left join training_jobs j on j.job_id = v.job_id

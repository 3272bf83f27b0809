-- Each group's best-matching finished job, as its next version.
with chosen as (
    select model_group, job_id, artifact_uri as uri
    from training_jobs
    where job_status = 'Completed' and artifact_uri is not null and contains(job_name, 'trees')
    qualify row_number() over (
        partition by model_group
        order by case when contains(job_name, 'trees-housing') then 1 when contains(job_name, 'trees-tune') then 2 end
                     nulls last, created_at desc, job_id desc) = 1
)
select model_group, job_id, coalesce(uri, 'store://models/default/model.bin') as artifact_uri,
       string_split(artifact_uri, '/')[-1] as artifact_name,
       1 + (select count(*) from model_packages p where p.model_group = g.model_group) as model_version,
       'PendingManualApproval' as approval_status
from (select distinct model_group from training_jobs where model_group is not null) g
left join chosen using (model_group)

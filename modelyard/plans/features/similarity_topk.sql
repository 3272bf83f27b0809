-- The ten vectors most similar to each label's mean.
with usable as (
    select vec_id, label, embedding::double[] as vector
    from embeddings
    where len(embedding) = 64 and len([x for x in embedding if isfinite(x)]) = 64
      and len([x for x in embedding if x != 0]) > 0
), elements as (
    select label, place, avg(x) as mean
    from (select label, unnest(range(64)) as place, unnest(vector) as x from usable where label is not null)
    group by all
), queries as (
    select label as query_label, list(mean order by place) as query
    from elements
    group by label
    having bool_or(mean != 0)
), scored as (
    select query_label, vec_id, list_cosine_similarity(query, vector) as cosine from queries, usable
)
select query_label, (row_number() over (partition by query_label order by cosine desc, vec_id))::int as hit_rank,
       vec_id, cosine
from scored
qualify hit_rank <= 10

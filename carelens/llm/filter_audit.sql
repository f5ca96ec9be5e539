-- What five filters keep and remove in each of their 120 orders, by source.
with texts as (
    select doc_id, coalesce(source, '') as part, coalesce(text, '') as text from documents
),
words as (
    select *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words from texts
),
copies as (
    select *, doc_id > min(doc_id) over (partition by text) as is_copy from words
),
fails as (
    select part, coalesce(quality = 1, false) as good, coalesce(toxic = 1, false) as toxic, list_filter([
        case when len(words) < 50 then 'A' end,
        case when 100 * len(list_distinct(words)) < 65 * len(words) then 'B' end,
        case when 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) then 'C' end,
        case when regexp_matches(text, '[#$%&*|]') then 'D' end,
        case when is_copy then 'E' end
    ], lambda l: l is not null) as failed
    from copies left join labels using (doc_id)
),
sets as (
    select part, failed, count(*) as n, count_if(good) as good, count_if(toxic) as toxic from fails group by all
),
letters as (select unnest(['A', 'B', 'C', 'D', 'E']) as l),
orders as (
    select [a.l, b.l, c.l, d.l, e.l] as o
    from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
),
steps as (
    select array_to_string(o, '') as filter_order, step, o[step] as own, o[:step - 1] as earlier
    from orders, (select unnest(range(1, 6)) as step)
),
counted as (
    select part, filter_order, step, own,
        coalesce(sum(n) filter (not list_has_any(failed, earlier) and not list_contains(failed, own)), 0) as kept,
        coalesce(sum(n) filter (not list_has_any(failed, earlier) and list_contains(failed, own)), 0) as removed,
        coalesce(sum(n) filter (list_has_any(failed, earlier) and list_contains(failed, own)), 0) as redundant,
        coalesce(sum(n) filter (failed = [own]), 0) as unique_fails,
        coalesce(sum(good) filter (not list_has_any(failed, earlier) and list_contains(failed, own)), 0) as good_lost,
        coalesce(sum(toxic) filter (not list_has_any(failed, earlier) and list_contains(failed, own)), 0) as toxic_lost
    from sets, steps
    group by all
)
select part, filter_order, step::int as step, kept::bigint as kept, removed::bigint as removed,
    redundant::bigint as redundant, unique_fails::bigint as unique_fails, good_lost::bigint as good_lost,
    toxic_lost::bigint as toxic_lost, (sum(removed) over (partition by part, own))::bigint as shapley
from counted

-- Expected daily timetable and hourly feed files, flagged present or missing, plus unexpected files.
with expected as (
    select strftime(d, '%Y-%m-%d') || '.xml' as file_name, 'timetable' as kind
    from generate_series(date '2026-01-01', date '2026-01-31', interval 1 day) t(d)
    union all
    select strftime(d, '%Y-%m-%d') || '-' || lpad(cast(h as varchar), 2, '0') || '.pport', 'feed'
    from generate_series(date '2026-01-01', date '2026-02-01', interval 1 day) t(d), range(24) r(h)
), found as (
    select file_name, count(*) as n, 'timetable' as kind from timetable_journeys group by file_name
    union all
    select file_name, count(*) as n, 'feed' as kind from feed_messages group by file_name
), found_total as (
    select file_name, sum(n) as n, min(kind) as kind from found group by file_name
)
select coalesce(e.file_name, f.file_name) as file_name, coalesce(e.kind, f.kind) as kind,
       e.file_name is not null as expected, f.file_name is not null as present, coalesce(f.n, 0) as rows
from expected e full outer join found_total f on e.file_name = f.file_name

-- Run ids kept more than once, with the copy whose attributes win.
with kept as (
    select *, cast(substr(file_name, 1, 10) as date) as file_date
    from timetable_journeys
    where regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}.*')
      and coalesce(is_passenger_svc in ('true', 'false'), true) and coalesce(deleted in ('true', 'false'), true) and coalesce(is_charter in ('true', 'false'), true) and rid is not null and toc is not null and len(list_filter(or_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(opor_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(ip_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(opip_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(pp_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(dt_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(opdt_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0
      and coalesce(is_passenger_svc, 'true') = 'true'
      and regexp_full_match(ssd, '\d{4}-\d{2}-\d{2}')
      and try_cast(ssd as date) = cast(substr(file_name, 1, 10) as date)
), ranked as (
    select *, row_number() over (partition by rid order by file_date desc, file_position desc) as rn,
           count(*) over (partition by rid) as copies
    from kept
)
select rid, copies, file_name, file_position as winning_position from ranked where rn = 1 and copies > 1

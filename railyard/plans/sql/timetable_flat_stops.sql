-- Every stop element of every timetable row, one row each, attributes as written.
with e as (
    select rid, uid, file_name, file_position, 'OR' as stop_type, i as list_index, s
    from (select rid, uid, file_name, file_position, unnest(or_stops) as s, unnest(range(len(or_stops)))::int as i
          from timetable_journeys)
    union all
    select rid, uid, file_name, file_position, 'OPOR' as stop_type, i as list_index, s
    from (select rid, uid, file_name, file_position, unnest(opor_stops) as s, unnest(range(len(opor_stops)))::int as i
          from timetable_journeys)
    union all
    select rid, uid, file_name, file_position, 'IP' as stop_type, i as list_index, s
    from (select rid, uid, file_name, file_position, unnest(ip_stops) as s, unnest(range(len(ip_stops)))::int as i
          from timetable_journeys)
    union all
    select rid, uid, file_name, file_position, 'OPIP' as stop_type, i as list_index, s
    from (select rid, uid, file_name, file_position, unnest(opip_stops) as s, unnest(range(len(opip_stops)))::int as i
          from timetable_journeys)
    union all
    select rid, uid, file_name, file_position, 'PP' as stop_type, i as list_index, s
    from (select rid, uid, file_name, file_position, unnest(pp_stops) as s, unnest(range(len(pp_stops)))::int as i
          from timetable_journeys)
    union all
    select rid, uid, file_name, file_position, 'DT' as stop_type, i as list_index, s
    from (select rid, uid, file_name, file_position, unnest(dt_stops) as s, unnest(range(len(dt_stops)))::int as i
          from timetable_journeys)
    union all
    select rid, uid, file_name, file_position, 'OPDT' as stop_type, i as list_index, s
    from (select rid, uid, file_name, file_position, unnest(opdt_stops) as s, unnest(range(len(opdt_stops)))::int as i
          from timetable_journeys)
)
select rid, uid, file_name, file_position, stop_type, list_index, s.tpl as tpl, s.act as act, s.plan_act as plan_act, s.can as can, s.plat as plat, s.wta as wta, s.wtd as wtd, s.wtp as wtp, s.pta as pta, s.ptd as ptd, s.fd as fd, s.rdelay as rdelay
from e

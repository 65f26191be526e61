-- Enrollment flows by looking each person up in the month before, the month itself and all earlier months.
with months as (select distinct year_month_int, year * 12 + month as i from calendar where day = 1),
people as (
  select distinct data_source, nullif(payer, '') as payer, nullif(plan, '') as plan, person_id, i
  from member_months join months on year_month_int = try_cast(replace(year_month, '-', '') as int) where person_id is not null),
spans as (select data_source, payer, plan, min(i) as lo, max(i) as hi from people group by all),
spine as (select data_source, payer, plan, i, year_month_int from spans join months on i between lo and hi),
series_people as (
  select s.*, p.person_id, bool_or(p.i = s.i) as here, bool_or(p.i = s.i - 1) as before
  from spine s join people p on s.data_source is not distinct from p.data_source and s.payer is not distinct from p.payer
   and s.plan is not distinct from p.plan and p.i between s.i - 1 and s.i group by all),
classed as (
  select *, exists (select 1 from people q where q.person_id = x.person_id and q.i = x.i - 1) as anywhere_before,
         exists (select 1 from people q where q.person_id = x.person_id and q.i < x.i) as ever_before,
         exists (select 1 from people q where q.person_id = x.person_id and q.i = x.i) as anywhere_now
  from series_people x)
select s.data_source, s.payer, s.plan, s.year_month_int,
       count(*) filter (before) as opening,
       count(*) filter (here and not before and anywhere_before) as moved_in,
       count(*) filter (here and not before and not ever_before) as new_people,
       count(*) filter (here and not before and not anywhere_before and ever_before) as returned,
       count(*) filter (before and not here and anywhere_now) as moved_out,
       count(*) filter (before and not here and not anywhere_now) as dropped,
       count(*) filter (here) as closing
from spine s left join classed c on s.data_source is not distinct from c.data_source and s.payer is not distinct from c.payer
 and s.plan is not distinct from c.plan and s.i = c.i
group by s.data_source, s.payer, s.plan, s.year_month_int

-- Completion of paid amounts as of 2024-12, with each factor summed over its own cells of the triangle.
with months as (select distinct year_month_int from calendar where day = 1),
enrolled as (
  select distinct data_source, payer, plan, person_id, year_month_int
  from member_months join months on year_month_int = try_cast(replace(year_month, '-', '') as int)),
lines as (
  select c.data_source, c.payer, c.plan, d.year_month_int, coalesce(c.paid_amount, 0) as paid,
         d.year * 12 + d.month as service, year(c.paid_date) * 12 + month(c.paid_date) as paid_month, 2024 * 12 + 12 as valuation
  from core_medical_claim c join calendar d on d.full_date = coalesce(c.claim_line_start_date, c.claim_start_date)
  join enrolled e on e.data_source = c.data_source and e.person_id = c.person_id and e.year_month_int = d.year_month_int
   and coalesce(e.payer, '') = coalesce(c.payer, '') and coalesce(e.plan, '') = coalesce(c.plan, '')),
aged as (
  select *, valuation - service as age, least(greatest(paid_month - service, 0), 12) as lag
  from lines where service <= valuation and paid_month <= valuation),
factors as (
  select data_source, k, coalesce((sum(paid) filter (lag <= k + 1))::double / nullif(sum(paid) filter (lag <= k), 0)::double, 1) as f
  from (select distinct data_source from aged) join range(12) r(k) on true left join aged using (data_source)
  where age >= k + 1 group by data_source, k),
series as (
  select data_source, payer, plan, year_month_int, age::int as age_months, sum(paid)::decimal(28,2) as paid_to_date from aged group by all),
completed as (
  select s.*, coalesce((select product(f) from factors where factors.data_source = s.data_source and k >= age_months), 1) as completion_factor
  from series s)
select *, paid_to_date::double * completion_factor as completed_paid from completed

-- Invalid codes of dated lines and the listed codes that share their plain form.
with listed as (select distinct code_set, code from terminology where code is not null union select 'provider', npi from provider where npi is not null),
dated as (select m.* from medical_claim m join calendar on full_date = coalesce(claim_line_start_date, claim_start_date)),
inst as (select * from dated where claim_type = 'institutional' or claim_type is null),
observed as (
  select 'drg_code' as field_name, case drg_code_type when 'ms-drg' then 'ms_drg' when 'apr-drg' then 'apr_drg' end as code_set, drg_code as code from inst
  union all select 'revenue_center_code', 'revenue_center', revenue_center_code from inst
  union all select 'procedure_code_1', 'icd_10_pcs', procedure_code_1 from inst
  union all select 'procedure_code_2', 'icd_10_pcs', procedure_code_2 from inst
  union all select 'procedure_code_3', 'icd_10_pcs', procedure_code_3 from inst
  union all select 'discharge_disposition_code', 'discharge_disposition', discharge_disposition_code from inst
  union all select 'admit_source_code', 'admit_source', admit_source_code from inst
  union all select 'admit_type_code', 'admit_type', admit_type_code from inst
  union all select 'bill_type_code', 'bill_type', bill_type_code from inst
  union all select 'place_of_service_code', 'place_of_service', place_of_service_code from dated where claim_type = 'professional' or claim_type is null
  union all select 'hcpcs_code', 'hcpcs_level_2', hcpcs_code from dated
  union all select 'diagnosis_code_1', 'icd_10_cm', diagnosis_code_1 from dated
  union all select 'diagnosis_code_2', 'icd_10_cm', diagnosis_code_2 from dated
  union all select 'diagnosis_code_3', 'icd_10_cm', diagnosis_code_3 from dated
  union all select 'rendering_npi', 'provider', rendering_npi from dated
  union all select 'billing_npi', 'provider', billing_npi from dated
  union all select 'facility_npi', 'provider', facility_npi from dated
  union all select 'ndc_code', 'ndc', ndc_code from pharmacy_claim join calendar on full_date = coalesce(dispensing_date, paid_date)),
invalid as (
  select field_name, code_set, code, count(*) as observations, ltrim(upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')), '0') as plain
  from observed o where code <> '' and code_set is not null and not exists (select 1 from listed l where l.code_set = o.code_set and l.code = o.code)
  group by field_name, code_set, code),
plain_listed as (select *, ltrim(upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')), '0') as plain from listed)
select i.field_name, i.code_set, i.code, i.observations, count(*) as candidates, if(count(*) = 1, min(l.code), null) as suggested_code
from invalid i join plain_listed l on l.code_set = i.code_set and l.plain = i.plain and i.plain <> ''
group by i.field_name, i.code_set, i.code, i.observations

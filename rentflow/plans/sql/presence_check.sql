-- Every asset key of the ERP or the CRM: where it is and whether retirement explains a gap.
with s as (
    select trim(asset_id) as k, bool_or(coalesce(upper(status) like '%INATIV%', false)) as ret
    from assets where asset_id is not null group by 1
),
m as (select distinct trim(name) as k from crm_assets where name is not null)
select coalesce(s.k, m.k) as asset_id, s.k is not null as in_source, m.k is not null as in_mirror,
       coalesce(s.k is not null and m.k is null and s.ret, false) as explained
from s full outer join m on m.k = s.k

-- Per mapped status: CRM assets evaluated and those whose status changes.
with erp as (
    select trim(asset_id) as k,
           case when upper(trim(status)) like '%INATIV%' then 'Baixado'
                when upper(trim(status)) like '%INDISPON%' then 'Locado'
                when upper(trim(status)) like '%DISPON%' then 'Disponível' end as new_status
    from assets where asset_id is not null
    qualify row_number() over (partition by trim(asset_id) order by status) = 1
)
select e.new_status, cast(count(*) as bigint) as evaluated,
       cast(count(*) filter (where x.asset_status is distinct from e.new_status) as bigint) as updated
from crm_assets x join erp e on e.k = trim(x.name)
where e.new_status is not null
group by e.new_status

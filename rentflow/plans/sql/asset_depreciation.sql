-- Category, useful life, straight-line depreciation and net value at 2026-09-30.
with clean as (
    select trim(asset_id) as asset_id,
           case when regexp_matches(trim(purchased_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_cast(substr(trim(purchased_on), 1, 10) as date)
                when regexp_matches(trim(purchased_on), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                then try_cast(try_strptime(trim(purchased_on), '%d/%m/%Y') as date) end as purchased_on,
           case when regexp_matches(trim(entered_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_cast(substr(trim(entered_on), 1, 10) as date)
                when regexp_matches(trim(entered_on), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                then try_cast(try_strptime(trim(entered_on), '%d/%m/%Y') as date) end as entered_on,
           case when regexp_matches(trim(total_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(total_cost) as decimal(18,2)) end as total_cost,
           case when regexp_matches(trim(purchase_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(purchase_cost) as decimal(18,2)) end as purchase_cost,
           case when regexp_matches(trim(parts_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(parts_cost) as decimal(18,2)) end as parts_cost,
           case when regexp_matches(trim(tax_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(tax_cost) as decimal(18,2)) end as tax_cost,
           case when regexp_matches(trim(instalment_amount), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(instalment_amount) as decimal(18,2)) end as instalment_amount,
           case when regexp_matches(trim(life_months), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(life_months) as double) end as life_months,
           case when regexp_matches(trim(booked_depreciation), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(booked_depreciation) as decimal(18,2)) end as booked_depreciation,
           case when regexp_matches(trim(booked_net), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(booked_net) as decimal(18,2)) end as booked_net,
           description
    from asset_register
    where asset_id is not null and trim(asset_id) <> ''
),
dep as (
    select *,
           case when upper(description) like '%NOTEBOOK%' or upper(description) like '%LAPTOP%' then 'Notebook'
                when upper(description) like '%DESKTOP%' or upper(description) like '%COMPUTADOR%' then 'Desktop'
                when upper(description) like '%SERVIDOR%' or upper(description) like '%SERVER%' then 'Servidor'
                when upper(description) like '%TABLET%' or upper(description) like '%IPAD%' then 'Tablet'
                when upper(description) like '%IMPRESSORA%' then 'Impressora'
                when upper(description) like '%MONITOR%' then 'Monitor'
                when upper(description) like '%SAMSUNG%' or upper(description) like '%IPHONE%'
                  or upper(description) like '%SMARTPHONE%' or upper(description) like '%MOTOROLA%'
                  or upper(description) like '%CELULAR%' then 'Smartphone'
                else 'Outros' end as category,
           coalesce(cast(trunc(life_months) as integer),
                    case when upper(description) like '%SAMSUNG%' or upper(description) like '%IPHONE%'
                           or upper(description) like '%SMARTPHONE%' or upper(description) like '%MOTOROLA%'
                         then 24 else 60 end) as life,
           cast((year(date '2026-09-30') - year(purchased_on)) * 12
                + (month(date '2026-09-30') - month(purchased_on)) as integer) as months
    from clean
),
calc as (
    select *, case when life = 0 then 60 else life end as life_used,
           cast(round(total_cost * 100) as hugeint) * months as num
    from dep
),
fin as (
    select *,
           case when total_cost is null or purchased_on is null then null
                else cast(least(total_cost,
                                cast(sign(num) * ((abs(num) * 2 + life_used) // (2 * life_used)) as decimal(38,0)) / 100)
                          as decimal(18,2)) end as depreciation
    from calc
)
select asset_id, category, life as life_months, total_cost, purchased_on, months, depreciation,
       case when depreciation is null then null
            else cast(greatest(0, total_cost - depreciation) as decimal(18,2)) end as net_value
from fin

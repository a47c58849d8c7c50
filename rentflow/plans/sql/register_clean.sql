-- Cleaned register rows: code trimmed, dates and plain numbers parsed.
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
)
select * from clean

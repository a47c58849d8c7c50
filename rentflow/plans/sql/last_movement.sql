-- Latest movement per asset by date, sequence and row id (NULLs lowest).
select asset_id, row_id, contract_id, direction, moved_on, seq, plan from (
    select row_id, trim(asset_id) as asset_id, trim(contract_id) as contract_id,
           upper(trim(direction)) as direction, moved_on, seq, plan,
           row_number() over (partition by trim(asset_id)
                              order by moved_on desc nulls last, seq desc nulls last, row_id desc) as rn
    from movements where asset_id is not null
) t where rn = 1

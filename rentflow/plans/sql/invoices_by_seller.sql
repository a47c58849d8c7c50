-- Invoice count per non-blank seller.
select c.seller_name, cast(count(*) as bigint) as invoices
from invoices i join contracts c on trim(c.contract_id) = trim(i.contract_id)
where c.seller_name is not null and trim(c.seller_name) <> ''
group by c.seller_name

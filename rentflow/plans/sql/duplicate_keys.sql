-- The ten most repeated invoice numbers with count and total.
select cast(rnk as integer) as rank, invoice_number, rows, total from (
    select invoice_number, cast(count(*) as bigint) as rows, cast(coalesce(sum(amount), 0) as decimal(28,2)) as total,
           row_number() over (order by count(*) desc, invoice_number) as rnk
    from invoices where invoice_number is not null group by invoice_number having count(*) > 1
) t where rnk <= 10

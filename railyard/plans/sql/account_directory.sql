-- Customer and administrator accounts without password hashes.
select 'customer' as role, id, email, forename, surname from customer_accounts
union all
select 'administrator' as role, id, email, forename, surname from admin_accounts

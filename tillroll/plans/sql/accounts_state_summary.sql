-- Accounts, open accounts and exact total balance per stored state.
select state, count(*)::bigint as accounts, count(*) filter (where closed_at is null)::bigint as open_accounts,
       cast(round(sum(cast(balance as decimal(28,10))), 2) as double) as total_balance
from accounts group by 1

-- Accounts whose state can name one folder.
select * from accounts
where state is not null and state <> '' and strpos(state, '/') = 0 and strpos(state, '\') = 0
  and state not in ('.', '..') and state = trim(state) and not regexp_matches(state, '^\s|\s$|[\x00-\x1f]')

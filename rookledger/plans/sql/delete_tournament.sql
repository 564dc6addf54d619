FROM deletions_log UNION ALL FROM (${audit_rows})

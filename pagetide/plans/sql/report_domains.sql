SELECT domain, domain NOT IN (SELECT domain FROM stored_domains) AS is_new
FROM (SELECT domain FROM stored_domains UNION SELECT domain FROM $events)

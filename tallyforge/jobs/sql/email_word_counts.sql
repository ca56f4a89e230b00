SELECT folder, word, count(*) AS n_occurrences, count(DISTINCT email_id) AS n_emails
FROM (SELECT email_id, folder, unnest(string_split(body, ' ')) AS word FROM emails)
GROUP BY ALL

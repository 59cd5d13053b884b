SELECT produced_at::DATE AS posting_date,
       count(*) AS postings,
       count(*) - count(company) AS null_company,
       count(*) - count(title) AS null_title,
       count(*) FILTER (company = '' OR title = '') AS empty_name,
       count(*) - count(request_id) AS no_request_id,
       count(*) FILTER (NOT askable) AS unaskable,
       count(*) FILTER (own NOT BETWEEN 0 AND 7) AS odd_level
FROM keyed
GROUP BY posting_date

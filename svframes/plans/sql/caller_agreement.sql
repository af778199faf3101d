-- uses: call_partners
SELECT sample_name, call_set, svtype, count(*) AS n_calls, count(*) FILTER (confirmed) AS n_confirmed,
    count(*) FILTER (same_type) AS n_same_type, avg(confirmed::INT) AS confirmed_share
FROM call_partners
GROUP BY ALL

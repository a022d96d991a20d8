WITH RECURSIVE
-- include parts/served_by_latest
SELECT registered_name, requested_at::DATE AS request_date, count(*) AS n_requests,
       count(*) FILTER (received_at > requested_at + INTERVAL 24 HOURS) AS n_late,
       count(prediction) AS n_scored, count(prediction = confirmed_species) AS n_judged,
       100 * avg((prediction = confirmed_species)::INT) AS accuracy
FROM served WHERE registered_name IS NOT NULL GROUP BY ALL

       count(cells.feature) AS n, count(cells.feature) - count(x) AS n_missing, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS max

WITH binned AS (
    SELECT series_id, min(r) OVER s AS lo, max(r) OVER s AS hi,
        CASE WHEN hi = lo THEN 1 ELSE least(50, 1 + floor(50 * (r - lo) / (hi - lo))) END AS bin_no, r
    FROM ${additive_residuals} WINDOW s AS (PARTITION BY series_id)
), bins AS (
    SELECT series_id, lo, hi, unnest(range(1, 51))::INT AS bin_no FROM (SELECT DISTINCT series_id, lo, hi FROM binned)
)
SELECT series_id, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS bin_start, lo + bin_no * (hi - lo) / 50 AS bin_end,
    count(r) AS n_values
FROM bins LEFT JOIN binned USING (series_id, lo, hi, bin_no) GROUP BY ALL

SELECT area_id, axis_name, bucket_no, count(*) AS n_values, avg(r) AS mean_residual, avg(r * r) AS mean_square,
    max(abs(r)) AS max_abs
FROM (
    SELECT area_id, r, unnest(['month', 'temp_s95']) AS axis_name,
        unnest([100 * cal_year + cal_month, floor(temp_s95)::INT]) AS bucket_no
    FROM ${additive_residuals}
)
WHERE bucket_no IS NOT NULL GROUP BY ALL

WITH split AS (
    SELECT series_id, obs_date, is_future,
        CASE WHEN obs_date <= DATE '2021-09-01' THEN 'train' WHEN obs_date <= DATE '2022-09-01' THEN 'validation'
            ELSE 'test' END AS split_name,
        row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS row_no,
        count(*) FILTER (obs_date <= DATE '2021-09-01') OVER (PARTITION BY series_id) AS n
    FROM ${distinct_days}
)
SELECT series_id, obs_date, split_name,
    CASE WHEN split_name = 'train' AND n > 10
        THEN list_max([k FOR k IN range(10) IF 1 + k * (n - 1) // 10 <= row_no]) END::INT AS block_no,
    CASE WHEN NOT is_future
        THEN ntile(3) OVER (PARTITION BY series_id, is_future ORDER BY obs_date) - 1 END::INT AS fold_no,
    NOT is_future AND row_number() OVER (PARTITION BY series_id, is_future ORDER BY obs_date DESC) <= 2 AS is_holdout
FROM split

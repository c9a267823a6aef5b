-- star
, active AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', purchase_day) AS DATE) AS month
    FROM f_order WHERE purchase_day IS NOT NULL
),
cohort AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY customer_unique_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS persons,
       max(s.cohort_size) AS cohort_size
FROM active a JOIN cohort c ON a.customer_unique_id = c.customer_unique_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2

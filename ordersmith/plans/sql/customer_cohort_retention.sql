SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
       s.cohort_persons,
       COUNT(*) AS active_persons,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_persons AS retention
FROM _person_months m
JOIN (SELECT customer_unique_id, MIN(month) AS cohort_month FROM _person_months GROUP BY 1) f USING (customer_unique_id)
JOIN (
  SELECT cohort_month, COUNT(*) AS cohort_persons
  FROM (SELECT customer_unique_id, MIN(month) AS cohort_month FROM _person_months GROUP BY 1) g
  GROUP BY 1
) s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3

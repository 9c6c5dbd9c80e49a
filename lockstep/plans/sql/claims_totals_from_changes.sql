SELECT load_id, coalesce(line_of_business, 'unknown') AS line_of_business, count(*) AS claims,
       sum(reserve_amount) AS reserve_total, sum(paid_amount) AS paid_total
FROM (SELECT DISTINCT load_id, claim_id, class_code, reserve_amount, paid_amount FROM claim_snapshots)
LEFT JOIN claim_class USING (class_code)
GROUP BY 1, 2

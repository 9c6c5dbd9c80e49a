WITH latest AS (
    SELECT * FROM customer_batch WHERE customer_id IS NOT NULL
    QUALIFY "timestamp" = max("timestamp") OVER (PARTITION BY customer_id)),
feed AS (
    SELECT customer_id, any_value(v) AS v, any_value("timestamp") AS at
    FROM (SELECT customer_id, "timestamp", {'f': first_name, 'l': last_name, 'e': email, 'a': address} AS v FROM latest)
    GROUP BY customer_id HAVING count(DISTINCT v) = 1),
sides AS (
    SELECT s.*, b.first_name AS bf, b.last_name AS bl, b.email AS be, b.address AS ba, f.v.f AS ff, f.v.l AS fl, f.v.e AS fe, f.v.a AS fa,
           f.at IS NOT NULL AND (b.customer_id IS NULL OR f.at > b."timestamp") AS fed
    FROM (SELECT DISTINCT * FROM customer_source) s LEFT JOIN stage_customer b USING (customer_id) LEFT JOIN feed f USING (customer_id))
SELECT customer_id,
       CASE WHEN fed AND ff IS DISTINCT FROM bf AND first_name IS NOT DISTINCT FROM bf THEN ff ELSE first_name END AS first_name,
       CASE WHEN fed AND fl IS DISTINCT FROM bl AND last_name IS NOT DISTINCT FROM bl THEN fl ELSE last_name END AS last_name,
       CASE WHEN fed AND fe IS DISTINCT FROM be AND email IS NOT DISTINCT FROM be THEN fe ELSE email END AS email,
       phone_number,
       CASE WHEN fed AND fa IS DISTINCT FROM ba AND address IS NOT DISTINCT FROM ba THEN fa ELSE address END AS address,
       list_filter([
           CASE WHEN fed AND fa IS DISTINCT FROM ba AND address IS DISTINCT FROM ba AND address IS DISTINCT FROM fa THEN 'address' END,
           CASE WHEN fed AND fe IS DISTINCT FROM be AND email IS DISTINCT FROM be AND email IS DISTINCT FROM fe THEN 'email' END,
           CASE WHEN fed AND ff IS DISTINCT FROM bf AND first_name IS DISTINCT FROM bf AND first_name IS DISTINCT FROM ff THEN 'first_name' END,
           CASE WHEN fed AND fl IS DISTINCT FROM bl AND last_name IS DISTINCT FROM bl AND last_name IS DISTINCT FROM fl THEN 'last_name' END],
           lambda x: x IS NOT NULL) AS conflicts
FROM sides

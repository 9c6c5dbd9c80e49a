WITH ids AS (SELECT range AS id FROM range((SELECT count(DISTINCT customer_id) FROM customer_source
                                                 WHERE customer_id IS NOT NULL)))
, n AS (SELECT id, list_extract(['Ada', 'Bram', 'Cleo', 'Dario', 'Elin', 'Femi', 'Gus', 'Hana', 'Ivo', 'Juno'], (('0x' || substr(md5('42:first_name:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1) AS f, list_extract(['Arden', 'Brook', 'Calder', 'Dunmore', 'Ellery', 'Fairholm', 'Garrow', 'Hale', 'Iverson', 'Jessup'], (('0x' || substr(md5('42:last_name:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1) AS l FROM ids)
SELECT id::INTEGER AS customer_id, f AS first_name, l AS last_name, lower(f) || '.' || lower(l) || '@' || lower(l) || '.com' AS email,
       printf('+1-%d-%d-%d', (100 + ('0x' || substr(md5('42:phone_a:' || (-1)::VARCHAR), 1, 8))::BIGINT % 900), (100 + ('0x' || substr(md5('42:phone_b:' || (-1)::VARCHAR), 1, 8))::BIGINT % 900),
              (1000 + ('0x' || substr(md5('42:phone_c:' || (-1)::VARCHAR), 1, 8))::BIGINT % 9000)) AS phone_number,
       printf('%d %s, %s, %s', (100 + ('0x' || substr(md5('42:street_number:' || (id)::VARCHAR), 1, 8))::BIGINT % 9900), list_extract(['Alder Way', 'Birch Ln', 'Cobble Rd', 'Dove Ct', 'Ember St', 'Fern Ave', 'Gull Row', 'Heath Dr', 'Iris Pl', 'Juniper Blvd'], (('0x' || substr(md5('42:street:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1),
              list_extract(['Lindmere', 'Ostvale', 'Brackwater', 'Calloway', 'Dunharrow', 'Eastfold', 'Fenwick', 'Greyport', 'Highcombe', 'Ivybridge'], (('0x' || substr(md5('42:city:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1), list_extract(['10482', '20917', '31356', '42718', '53094', '64251', '75630', '86025', '97413', '08369'], (('0x' || substr(md5('42:zip:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1)) AS address,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS timestamp
FROM n

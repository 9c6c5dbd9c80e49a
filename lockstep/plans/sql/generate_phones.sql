WITH ids AS (SELECT range AS id FROM range((SELECT count(DISTINCT customer_id) FROM customer_source
                                                 WHERE customer_id IS NOT NULL)))
SELECT id, printf('+1-%d-%d-%d', (100 + ('0x' || substr(md5('42:phone_a:' || (-1)::VARCHAR), 1, 8))::BIGINT % 900), (100 + ('0x' || substr(md5('42:phone_b:' || (-1)::VARCHAR), 1, 8))::BIGINT % 900),
              (1000 + ('0x' || substr(md5('42:phone_c:' || (-1)::VARCHAR), 1, 8))::BIGINT % 9000)) AS phone_number FROM ids

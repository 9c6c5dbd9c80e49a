WITH ids AS (SELECT range AS id FROM range((SELECT count(DISTINCT customer_id) FROM customer_source
                                                 WHERE customer_id IS NOT NULL)))
SELECT id, printf('%d %s, %s, %s', (100 + ('0x' || substr(md5('42:street_number:' || (id)::VARCHAR), 1, 8))::BIGINT % 9900), list_extract(['Alder Way', 'Birch Ln', 'Cobble Rd', 'Dove Ct', 'Ember St', 'Fern Ave', 'Gull Row', 'Heath Dr', 'Iris Pl', 'Juniper Blvd'], (('0x' || substr(md5('42:street:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1),
              list_extract(['Lindmere', 'Ostvale', 'Brackwater', 'Calloway', 'Dunharrow', 'Eastfold', 'Fenwick', 'Greyport', 'Highcombe', 'Ivybridge'], (('0x' || substr(md5('42:city:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1), list_extract(['10482', '20917', '31356', '42718', '53094', '64251', '75630', '86025', '97413', '08369'], (('0x' || substr(md5('42:zip:' || (id)::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER + 1)) AS address FROM ids

SELECT * FROM customer_source WHERE NOT coalesce(email = 'no-email@placeholder.invalid', false)

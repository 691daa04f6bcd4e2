-- Customers with region title-cased word by word.
SELECT customer_id, customer_name, segment, city, state, array_to_string(list_transform(regexp_extract_all(region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS region FROM customer_master

-- Every landed line with the entity that its folder stands for, and whether its ending fits.
SELECT l.*, f.entity, f.ending, f.header, ends_with(l.source_file, f.ending) AS accepted,
       trim(l.line_text, ' ' || chr(9)) = '' AS is_blank,
       [trim(field, ' ' || chr(9)) FOR field IN string_split(l.line_text, ',')] AS fields
FROM landing_lines l
LEFT JOIN (VALUES
    ('raw_csv/customers/', 'customers', '.csv',
     'customer_id,first_name,last_name,email,phone,city,state,loyalty_tier,created_at'),
    ('raw_csv/products/', 'products', '.csv', 'product_id,product_name,category,price,brand'),
    ('raw_csv/stores/', 'stores', '.csv', 'store_id,store_name,city,state,region'),
    ('raw_csv/sales_header/', 'sales_header', '.csv',
     'transaction_id,customer_id,store_id,transaction_timestamp,total_amount'),
    ('raw_csv/sales_line_items/', 'line_items', '.csv',
     'line_item_id,transaction_id,product_id,quantity,price'),
    ('raw_json/promotions/', 'promotions', '.json', NULL),
    ('raw_json/loyalty_rules/', 'loyalty_rules', '.json', NULL)
) f(folder, entity, ending, header) ON starts_with(l.source_file, f.folder)

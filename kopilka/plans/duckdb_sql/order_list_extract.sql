SELECT account_id, year, unnest(regexp_extract_all(html, 'class=''order_view-id''>([^<]*)<', 1)) AS order_id
FROM order_list_pages

SELECT order_id, receipt_id
FROM (
    SELECT order_id,
           regexp_replace(regexp_extract(html, 'class=''page-control_blank''[^>]*>[^<]*<a [^>]*href=''([^'']*)''', 1),
                          '[^0-9]', '', 'g') AS receipt_id
    FROM order_pages
) links
WHERE receipt_id <> ''

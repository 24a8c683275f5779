SELECT time, 'USD/RUB' AS rate, c AS value FROM prices WHERE ticker = 'USD000UTSTOM'

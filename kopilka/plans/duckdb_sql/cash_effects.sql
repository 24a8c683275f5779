-- Cash effect of every ledger row (NULL when a factor or the fee is NULL, or the code has no effect).
SELECT account_id, currency, date,
       CASE
           WHEN (operation = 'BUY' AND type IN ('M', 'D')) OR (operation = 'SELL' AND type = 'S')
               THEN price * quantity - fee
           WHEN operation = 'BUY' AND type = 'S' THEN -(price * quantity) - fee
           WHEN operation = 'BUY' AND type = 'B' THEN -(price * nominal * quantity) / 100 - fee
           WHEN operation = 'SELL' AND type IN ('F', 'TAX', 'M') THEN -(price * quantity) - fee
       END AS effect
FROM ledger

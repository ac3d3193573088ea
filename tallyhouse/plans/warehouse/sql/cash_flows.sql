-- Staged transactions with the way their type moves money: 1 in, -1 out, 0 neither.
SELECT t.*, coalesce(way, 0) AS way,
       if(way = 1, transaction_amount, 0) AS credit, if(way = -1, transaction_amount, 0) AS debit
FROM {{stg_transactions}} t
LEFT JOIN (
    VALUES ('Deposit', 1), ('Interest', 1), ('Dividend', 1),
           ('Withdrawal', -1), ('Fee', -1), ('ATM', -1)
) ways(transaction_type, way) USING (transaction_type)

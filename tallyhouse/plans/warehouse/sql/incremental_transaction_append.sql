WITH after_first AS (
    SELECT 1 AS run_number, transaction_date, amount
    FROM bank_transactions WHERE loaded_at < '2026-03-01'
), after_second AS (
    FROM after_first
    UNION ALL
    SELECT 2, transaction_date, amount FROM bank_transactions
    WHERE loaded_at < '2026-04-01'
      AND ((SELECT count(*) FROM after_first) = 0
           OR transaction_date > (SELECT max(transaction_date) FROM after_first))
), after_third AS (
    FROM after_second
    UNION ALL
    SELECT 3, transaction_date, amount FROM bank_transactions
    WHERE (SELECT count(*) FROM after_second) = 0
       OR transaction_date > (SELECT max(transaction_date) FROM after_second)
)
SELECT run_number, transaction_date, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM after_third
GROUP BY ALL

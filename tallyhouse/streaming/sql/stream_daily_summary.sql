FROM {{mart_daily_transaction_summary}}

-- The accepted values of each category column of the bank sources.
FROM (VALUES
    ('bank_customers', 'risk_rating', ['High', 'Medium', 'Low']),
    ('bank_customers', 'account_status', ['Active', 'Inactive', 'Dormant', 'Closed']),
    ('bank_customers', 'client_segment', ['Retail', 'HNWI', 'UHNWI', 'Institutional']),
    ('bank_transactions', 'account_type',
     ['Checking', 'Savings', 'Credit Card', 'Brokerage', 'Loan']),
    ('bank_transactions', 'transaction_type',
     ['Deposit', 'Withdrawal', 'Transfer', 'Wire', 'ACH', 'Check', 'ATM', 'Fee', 'Interest',
      'Dividend']),
    ('bank_transactions', 'currency', ['USD', 'EUR', 'GBP', 'JPY', 'CHF']),
    ('bank_transactions', 'branch_city',
     ['New York', 'San Francisco', 'Chicago', 'London', 'Zurich', 'Hong Kong', 'Singapore',
      'Toronto']),
    ('bank_transactions', 'business_line',
     ['Retail', 'Private Banking', 'Wealth Mgmt', 'Institutional']),
    ('compliance_alerts', 'alert_type',
     ['Sanctions Match', 'Structuring', 'Large Cash', 'Velocity', 'Geo Anomaly',
      'Unusual Pattern']),
    ('compliance_alerts', 'status',
     ['Open', 'Under Review', 'Escalated', 'Closed - SAR Filed', 'Closed - No Action']),
    ('compliance_alerts', 'severity', ['Critical', 'High', 'Medium', 'Low'])
) lists(table_name, column_name, accepted)

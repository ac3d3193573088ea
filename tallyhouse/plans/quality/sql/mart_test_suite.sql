WITH daily AS (FROM {{mart_daily_transaction_summary}}),
alerts AS (FROM {{mart_compliance_dashboard}}),
risk AS (FROM {{mart_customer_risk_profile}}),
daily_tests AS (
    SELECT *, 'not_null' AS check_name
    FROM (
        SELECT count(*) - count(COLUMNS(['transaction_date', 'business_line', 'branch_city',
                                         'transaction_count']))
        FROM daily
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transaction_date,business_line,branch_city', count(*), 'unique_combination'
    FROM (SELECT 1 FROM daily GROUP BY transaction_date, business_line, branch_city
          HAVING count(*) > 1)
), alert_tests AS (
    SELECT *, 'not_null' AS check_name
    FROM (
        SELECT count(*) - count(COLUMNS(['surrogate_alert_key', 'alert_date', 'customer_id']))
        FROM alerts
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'surrogate_alert_key', count(*), 'unique'
    FROM (SELECT 1 FROM alerts GROUP BY surrogate_alert_key HAVING count(surrogate_alert_key) > 1)
), risk_tests AS (
    SELECT *, 'not_null' AS check_name
    FROM (
        SELECT count(*) - count(COLUMNS([
            'surrogate_customer_risk_key', 'customer_id', 'risk_rating', 'account_status',
            'onboarding_date', 'total_assets_under_management', 'client_segment',
            'total_transactions', 'total_transaction_amount', 'total_alerts',
            'derived_risk_category'
        ]))
        FROM risk
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'surrogate_customer_risk_key', count(*), 'unique'
    FROM (SELECT 1 FROM risk GROUP BY surrogate_customer_risk_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'customer_id', count(*), 'unique'
    FROM (SELECT 1 FROM risk GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL
    SELECT 'risk_rating', count(DISTINCT risk_rating), 'accepted_values'
    FROM risk WHERE risk_rating NOT IN ('High', 'Medium', 'Low')
    UNION ALL
    SELECT 'client_segment', count(DISTINCT client_segment), 'accepted_values'
    FROM risk WHERE client_segment NOT IN ('Retail', 'HNWI', 'UHNWI', 'Institutional')
    UNION ALL
    SELECT 'derived_risk_category', count(DISTINCT derived_risk_category), 'accepted_values'
    FROM risk WHERE derived_risk_category NOT IN ('Critical', 'High', 'Medium', 'Low', 'Minimal')
)
SELECT model, column_name, check_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'mart_daily_transaction_summary' AS model, * FROM daily_tests
    UNION ALL
    SELECT 'mart_compliance_dashboard', * FROM alert_tests
    UNION ALL
    SELECT 'mart_customer_risk_profile', * FROM risk_tests
)

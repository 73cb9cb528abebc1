-- Rows and nulls per column of the reports' inputs. A view has no files, so none lacks a column or retypes it.
WITH filled AS (
    SELECT 'touches' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM touches
    UNION ALL BY NAME
    SELECT 'crm_parties' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM crm_parties
    UNION ALL BY NAME
    SELECT 'channels' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM channels
    UNION ALL BY NAME
    SELECT 'ad_spend' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ad_spend
    UNION ALL BY NAME
    SELECT 'crm_activities' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM crm_activities
    UNION ALL BY NAME
    SELECT 'opportunities' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM opportunities
    UNION ALL BY NAME
    SELECT 'plan_history' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM plan_history
    UNION ALL BY NAME
    SELECT 'orgs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM orgs
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
)
SELECT table_name, column_name, row_count, row_count - filled_rows AS null_rows,
       0::BIGINT AS absent_files, 0::BIGINT AS absent_rows, 0::BIGINT AS retyped_files, 0::BIGINT AS retyped_rows
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_rows)

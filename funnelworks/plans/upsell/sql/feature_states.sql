-- One flag column per feature.
-- uses: feature_flags
PIVOT (SELECT history_id, feature || '_flag' AS name, flag FROM feature_flags)
ON name IN (
    'marketing_flag', 'booking_widget_flag', 'time_tracking_flag', 'service_agreements_flag',
    'employee_default_report_flag', 'additional_employee_flag', 'hide_time_tracking_card_flag',
    'old_mobile_billing_flag', 'tags_report_flag', 'unlimited_employees_flag', 'add_employee_flag',
    'card_terminal_flag', 'employee_custom_report_flag', 'accounting_sync_flag',
    'employee_time_tracking_flag', 'automation_hooks_flag', 'employee_report_flag',
    'inter_company_chat_flag', 'employee_live_map_flag', 'mobile_intercom_support_flag', 'intercom_flag',
    'sms_number_flag'
)
USING max(flag)

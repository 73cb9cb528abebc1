-- The add-on features, in report order.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'marketing', 'booking_widget', 'time_tracking', 'service_agreements', 'employee_default_report',
    'additional_employee', 'hide_time_tracking_card', 'old_mobile_billing', 'tags_report',
    'unlimited_employees', 'add_employee', 'card_terminal', 'employee_custom_report', 'accounting_sync',
    'employee_time_tracking', 'automation_hooks', 'employee_report', 'inter_company_chat',
    'employee_live_map', 'mobile_intercom_support', 'intercom', 'sms_number'
] AS names)

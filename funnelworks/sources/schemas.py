"""Declared schemas of the input tables. Timestamps are timezone-naive UTC; monetary amounts are decimals."""

SCHEMAS = {
    "touches": """
        touch_id bigint, ts timestamp_ntz, lead_id string, account_id string, channel string,
        subchannel string, is_deleted boolean, loaded_at timestamp_ntz
    """,
    "crm_parties": """
        party_id string, kind string, org_id bigint, vertical string, pod string, is_deleted boolean
    """,
    "channels": "channel string, super_group string",
    "ad_spend": """
        spend_date date, channel string, spend decimal(18,2), click_count bigint, impression_count bigint
    """,
    "crm_activities": """
        activity_id bigint, kind string, record_type string, lead_id string, account_id string,
        org_id bigint, ts timestamp_ntz, attended_ts timestamp_ntz, status string, is_deleted boolean
    """,
    "opportunities": """
        opportunity_id bigint, account_id string, org_id bigint, record_type string, vertical string,
        pod string, close_date date, amount decimal(18,2), is_closed boolean, loss_type string,
        is_deleted boolean,
        line_items array<struct<
            product_code string, family string, is_deleted boolean, product_deleted boolean>>
    """,
    "plan_history": """
        history_id bigint, org_id bigint, ts timestamp_ntz, plan_id bigint, previous_plan_id bigint,
        plan_name string, tier string, planchange int, saas decimal(18,2), featuresum decimal(18,2),
        features string, featurecount int, enrollment int, enrollment_ts timestamp_ntz, movetofree int,
        lit int, churn int, last_enrollment_ts timestamp_ntz, last_exit_ts timestamp_ntz,
        entry_point string, billing_suspended boolean
    """,
    "orgs": """
        org_id bigint, email string, contact_email string, vertical string, tier string, org_type string,
        tags array<string>, staff_changes array<struct<employee_id bigint, kind string>>,
        signup_date date, signup_channel string, enrollment_date date,
        eltv_1 decimal(18,2), eltv_2 decimal(18,2)
    """,
    "payments": """
        payment_date date, org_id bigint,
        card_amount decimal(18,2), instant_amount decimal(18,2), ach_amount decimal(18,2)
    """,
    "catalog_feed": "seq bigint, landed_at timestamp_ntz, kind string, request_key string, body string",
    "todo_requests": """
        request_id bigint, ts timestamp_ntz, list_id bigint, verb string, task_no bigint, task_text string
    """,
    "lexicon": """
        word string, sense int, meaning string,
        translations array<struct<lang string, term string, gloss string>>
    """,
    "region_spend": "line_id bigint, region_id bigint, spend_date date, channel string, spend decimal(18,2)",
    "region_results": "region_id bigint, week_end date, enrollments bigint",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
}

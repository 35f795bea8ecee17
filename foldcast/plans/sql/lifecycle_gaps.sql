SELECT
    as_of_date,
    internal_user_id,
    (first_delivery_date - prospect_created_at::DATE)::INT
        AS days_from_email_submission_to_first_delivery,
    (first_delivery_date - source_created_at::DATE)::INT
        AS days_from_account_creation_to_first_delivery,
    (first_delivery_date - accepted_terms::DATE)::INT
        AS days_from_accepting_terms_to_first_delivery,
    (first_delivery_date - first_order_billed_date)::INT AS days_from_conversion_to_first_delivery,
    (as_of_date - most_recent_delivery_date)::INT AS days_from_most_recent_delivery
FROM ({{cohort_dates}}) JOIN user_accounts USING (internal_user_id)

WITH issued AS (
    SELECT
        as_of_date,
        user_id AS internal_user_id,
        balance_change AS amount,
        as_of_date - created_at::DATE AS age,
        event_type IN ('User::ServiceLog', 'ReplacementCreditIssuance') AS cx,
        event_type
            IN ('User::PromoRedemption', 'LoyaltyMarketingEvent', 'PromotionalCreditIssuance')
            AS marketing,
        event_type = 'ReferralConversion' AS referral
    FROM ({{weekly_dates}})
    JOIN credit_events ON created_at::DATE BETWEEN DATE '2017-01-01' AND as_of_date
    WHERE balance_change > 0
),
sums AS (
    SELECT
        as_of_date,
        internal_user_id,
        sum(amount) FILTER (cx) AS total_cx_credit_issued,
        sum(amount) FILTER (marketing) AS total_marketing_credit_issued,
        sum(amount) FILTER (referral) AS total_referral_credit_issued,
        sum(amount) FILTER (cx AND age <= 7) AS total_cx_credit_issued_week,
        sum(amount) FILTER (marketing AND age <= 7) AS total_marketing_credit_issued_week,
        sum(amount) FILTER (cx AND age <= 28) AS total_cx_credit_issued_month,
        sum(amount) FILTER (marketing AND age <= 28) AS total_marketing_credit_issued_month
    FROM issued
    GROUP BY ALL
)
SELECT as_of_date, internal_user_id, coalesce(COLUMNS('^total_.*'), 0)::DECIMAL(28, 2) AS "\0"
FROM sums

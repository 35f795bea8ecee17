WITH ages AS (
    SELECT
        as_of_date,
        internal_user_id,
        as_of_date - invite.referral_issued_at::DATE AS earned,
        as_of_date - invite.sent_at::DATE AS sent,
        as_of_date - invite.converted_at::DATE AS redeemed
    FROM ({{weekly_dates}})
    JOIN (SELECT internal_user_id, unnest(referral_invites) AS invite FROM user_accounts)
        ON invite.referral_issued_at::DATE <= as_of_date
)
SELECT
    as_of_date,
    internal_user_id,
    count(*) AS referrals_earned_total,
    count(*) FILTER (sent >= 0) AS referrals_sent_total,
    count(*) FILTER (redeemed >= 0) AS referrals_redeemed_total,
    count(*) FILTER (earned <= 7) AS referrals_earned_week,
    count(*) FILTER (sent BETWEEN 0 AND 7) AS referrals_sent_week,
    count(*) FILTER (redeemed BETWEEN 0 AND 7) AS referrals_redeemed_week,
    count(*) FILTER (earned <= 28) AS referrals_earned_month,
    count(*) FILTER (sent BETWEEN 0 AND 28) AS referrals_sent_month,
    count(*) FILTER (redeemed BETWEEN 0 AND 28) AS referrals_redeemed_month
FROM ages
GROUP BY ALL

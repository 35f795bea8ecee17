SELECT
    internal_user_id,
    regexp_extract(email, '@([^@]*)', 1) AS email_domain,
    prospect_source_domain,
    who_referred_me IS NOT NULL AS referral_state,
    first_hit_utm_medium,
    last_hit_utm_medium
FROM user_accounts

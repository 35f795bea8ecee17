WITH joined AS (
    SELECT *
    FROM ({{snapshot_population}})
    JOIN (SELECT internal_user_id, external_id AS external_user_id FROM user_accounts)
        USING (internal_user_id)
    JOIN ({{acquisition}}) USING (internal_user_id)
    JOIN ({{lifecycle_gaps}}) USING (as_of_date, internal_user_id)
    JOIN ({{early_retention}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{delivery_defaults}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{card_type}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{order_totals}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{orders_of_month}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{recipes}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{preference_flags}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{referrals}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{ratings}}) USING (as_of_date, external_user_id)
    LEFT JOIN ({{issued_credit}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{support_issues}}) USING (as_of_date, internal_user_id)
    LEFT JOIN ({{app_visits}}) USING (as_of_date, external_user_id)
    LEFT JOIN ({{app_actions}}) USING (as_of_date, external_user_id)
    LEFT JOIN ({{census}}) USING (as_of_date, internal_user_id)
)
SELECT
    as_of_date,
    internal_user_id,
    COLUMNS('^days_from_.*'),
    email_domain, preferred_delivery_day, city, state, prospect_source_domain, referral_state,
    first_hit_utm_medium, last_hit_utm_medium, card_type,
    num_boxes_first_4_weeks, ordered_week_4, num_deliveries,
    coalesce(num_canceled_orders, 0) AS num_canceled_orders,
    num_addresses_delivered, avg_transit_time, total_gov, avg_gov, total_subscription_plates,
    total_dessert_plates, avg_plates_per_box,
    coalesce(COLUMNS('^num_(._serving_boxes|deliveries_month|canceled_orders_month)$'), 0) AS "\0",
    num_addresses_delivered_month,
    coalesce(COLUMNS('.*(_gov_month|_plates_month|_recipes_ordered)$'), 0) AS "\0",
    avg_portion_price,
    coalesce(COLUMNS('^dislikes_.*'), false) AS "\0",
    coalesce(COLUMNS('^referrals_.*'), 0) AS "\0",
    coalesce(COLUMNS('.*(_star_|_rating_|_review).*'), 0) AS "\0",
    coalesce(COLUMNS('.*_credit_issued.*'), 0) AS "\0",
    coalesce(COLUMNS(
        '^(box|delivery|product|payment|food|nutrition|spoiled|missing|culinary|poor).*'
    ), 0) AS "\0",
    coalesce(COLUMNS('^num_days_.*android.*'), 0) AS "\0",
    coalesce(COLUMNS('.*_on_(android|ios)$'), 0) AS "\0",
    COLUMNS('^(pop|edu|hou|inc|lan)_.*')
FROM joined

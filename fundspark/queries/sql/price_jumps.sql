SELECT scheme_code, nav_date, nav, previous_date, previous_nav, nav / previous_nav AS ratio,
       CASE WHEN next_nav IS NOT NULL
            THEN greatest(next_nav, previous_nav) <= 1.25 * least(next_nav, previous_nav)
       END AS reverted
FROM ${shared/positive_steps}
WHERE greatest(nav, previous_nav) > 1.25 * least(nav, previous_nav)

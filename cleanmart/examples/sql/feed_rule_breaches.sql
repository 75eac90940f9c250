UNPIVOT (
    SELECT
        coalesce(sum(deliveries) FILTER (any_hours <= 0 OR any_hours > 24), 0)::BIGINT
            AS hours_range,
        coalesce(sum(deliveries) FILTER (work_date IS NULL), 0)::BIGINT AS date_not_null,
        coalesce(sum(deliveries) FILTER (work_date > batch_date), 0)::BIGINT
            AS worked_before_delivery
    FROM judged_updates
) ON COLUMNS(*) INTO NAME rule VALUE violations

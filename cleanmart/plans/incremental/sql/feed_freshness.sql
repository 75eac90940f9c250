SELECT
    batch_date,
    sum(deliveries)::BIGINT AS delivered_rows,
    count(*) AS updates,
    max(submitted_utc) AS newest_submitted_at,
    count(*) FILTER (batch_date - submitted_utc::DATE > 7) AS delayed_updates,
    count(*) FILTER (work_date < date_trunc('month', submitted_utc)) AS backdated_updates,
    count(DISTINCT date_trunc('month', work_date))::INTEGER AS months_touched,
    min(work_date) AS oldest_date
FROM judged_updates
GROUP BY batch_date

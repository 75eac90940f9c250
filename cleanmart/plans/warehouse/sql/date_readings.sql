-- Every raw date text, with its format, the day that staging reads, and the check's verdict.
WITH texts AS (
    SELECT date AS text FROM timesheets UNION SELECT date FROM timesheet_updates
),
shaped AS (
    SELECT
        text,
        trim(text, ' ') AS bare,
        CASE
            WHEN regexp_full_match(bare, '\d{1,2}/\d{1,2}/\d{4}') THEN 'day_first'
            WHEN regexp_full_match(bare, '\d{4}-\d{1,2}-\d{1,2}') THEN 'iso'
            WHEN regexp_full_match(bare, '\d{1,2}-[A-Za-z]{3}-\d{2}') THEN 'month_name'
        END AS shape,
        regexp_extract(
            bare,
            '^(\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2})'
            || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
            || '(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?$',
            1
        ) AS year_first
    FROM texts
),
parsed AS (
    SELECT
        *,
        CASE shape
            WHEN 'day_first' THEN try_strptime(bare, '%d/%m/%Y')
            WHEN 'iso' THEN try_strptime(bare, '%Y-%m-%d')
            WHEN 'month_name' THEN try_strptime(bare, '%d-%b-%y')
        END::DATE AS strict,
        try_strptime(replace(year_first, '/', '-'), '%Y-%m-%d')::DATE AS lenient
    FROM shaped
)
SELECT
    text,
    shape,
    CASE WHEN strict >= DATE '0001-01-01' THEN strict END AS work_date,
    coalesce(work_date, CASE WHEN lenient >= DATE '0001-01-01' THEN lenient END) AS lenient_date,
    lenient_date IS NULL AS date_flagged
FROM parsed

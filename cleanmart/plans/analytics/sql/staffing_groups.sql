WITH RECURSIVE ties AS (
    SELECT
        'employee:' || employee_id AS employee,
        'project:' || project_id AS project,
        hours * 5 >= sum(hours) OVER (PARTITION BY employee_id) AS substantial
    FROM assignment_hours
),
links (here, there) AS (
    SELECT employee, project FROM ties WHERE substantial
    UNION ALL SELECT project, employee FROM ties WHERE substantial
),
reach (member, reached) AS (
    SELECT member, member FROM (SELECT DISTINCT unnest([employee, project]) AS member FROM ties)
    UNION
    SELECT member, there FROM reach JOIN links ON reached = here
)
SELECT
    split_part(member, ':', 1) AS member_type,
    member[strpos(member, ':') + 1:] AS member_id,
    min(reached) AS group_id,
    count(*) AS group_size
FROM reach
GROUP BY member

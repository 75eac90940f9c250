-- The job titles that the staff file may use.
SELECT unnest([
    'Data Engineer', 'Data Analyst', 'Backend Engineer', 'Data Scientist',
    'Product Manager', 'Analytics Engineer', 'DevOps Engineer', 'Project Manager'
]) AS role

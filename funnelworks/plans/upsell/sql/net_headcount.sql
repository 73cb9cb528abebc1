-- Distinct joiners and leavers per organization.
SELECT org_id, count(DISTINCT entry.employee_id) FILTER (entry.kind = 'new') AS joined,
       count(DISTINCT entry.employee_id) FILTER (entry.kind = 'old') AS departed,
       joined - departed AS employee_count
FROM (SELECT org_id, unnest(staff_changes) AS entry FROM orgs)
GROUP BY org_id

-- The payments of all but internal organizations.
SELECT * FROM payments p
WHERE NOT EXISTS (FROM orgs o WHERE o.org_id = p.org_id AND list_contains(o.tags, 'internal'))

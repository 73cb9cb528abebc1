-- Touches that are not deleted, once each, with their entity.
SELECT DISTINCT *, coalesce(account_id, lead_id) AS entity_id FROM touches WHERE NOT is_deleted

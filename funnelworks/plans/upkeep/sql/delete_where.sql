-- The touches that are not known to be deleted.
SELECT * FROM touches WHERE is_deleted IS NOT TRUE

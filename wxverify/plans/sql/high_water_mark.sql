-- Latest date already loaded in the replica.
SELECT coalesce(max(date), DATE '1970-01-01') AS mark FROM isd_replica

WITH days AS (SELECT DATE '2025-11-14' AS as_of) SELECT * FROM {snapshots}

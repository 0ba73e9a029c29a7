WITH days AS {accepted_days} SELECT * FROM {snapshots}

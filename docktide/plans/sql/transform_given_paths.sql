-- step: chosen_runs
SELECT * FROM decided_calls WHERE outcome = 'written';

SELECT enriched_rows.*, call_id FROM enriched_rows JOIN chosen_runs USING (network_id, snapshot_id)

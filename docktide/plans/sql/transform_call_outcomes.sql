SELECT call_id, network_id, snapshot_id, outcome, failure FROM decided_calls

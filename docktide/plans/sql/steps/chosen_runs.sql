SELECT * FROM paired_runs WHERE complete

SELECT file_id, instant, run_hour, clock_stamp FROM status_writes JOIN run_times ON text = collected_at

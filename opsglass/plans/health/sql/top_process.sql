SELECT reading_id, host, ts, top.pid, top.name, top.memory_percent FROM @distinct_readings WHERE top IS NOT NULL

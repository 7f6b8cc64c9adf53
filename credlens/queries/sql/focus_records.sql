SELECT * EXCLUDE (device_ip_addr) FROM facts SEMI JOIN focus ON id = record_id

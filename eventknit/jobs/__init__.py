"""Jobs that read a source and write durable outputs. All jobs are safe to stop and restart."""

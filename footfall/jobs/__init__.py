"""Jobs that read files, tables or streams, run reports and maintain output tables."""

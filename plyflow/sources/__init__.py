"""Storage I/O for tables, capture files, the message topic, workbooks and scratch space."""

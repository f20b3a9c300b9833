"""End-to-end batch jobs that publish their results as files, tables or views."""

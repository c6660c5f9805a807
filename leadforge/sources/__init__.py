"""Readers and writers: raw JSON snapshots, lead CSV files, the lead table and CSV export."""

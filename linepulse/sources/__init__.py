"""Readers and writers: MES tables, master-data sheets, snapshots, validation."""

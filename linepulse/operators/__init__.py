"""Relational operators of the order-KPI, master-data, changeover and plan jobs."""

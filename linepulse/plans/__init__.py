"""End-to-end jobs: read the tables of one folder and run an operator chain."""

"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the CRM tables it needs
from that folder and returns the job's result DataFrame."""

"""The analyses (login threats, insider threats, customer value), their reports and models,
and runnable jobs that read a folder of tables."""

"""Daily import jobs that keep the stored tables up to date, and their audits."""

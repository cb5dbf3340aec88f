"""Incremental jobs: index events and time to recovery kept current as rows stream in,
and a stored cohort table merged batch by batch."""

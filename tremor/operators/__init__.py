"""DataFrame operators: staging, marts, checks, upserts, analytics and spatial jobs."""

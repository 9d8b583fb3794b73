"""Streaming forms of the jobs: ranking, client upserts and request processing as files arrive."""

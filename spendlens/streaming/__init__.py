"""Structured Streaming jobs: incremental award loads, feedback upserts, the audit log.

Every sink writes one partition per micro-batch id and overwrites only that
partition, so a batch replayed after a failure rewrites exactly what it
wrote before; progress lives in the query's checkpoint folder, so a stopped
job resumes where it left off.
"""

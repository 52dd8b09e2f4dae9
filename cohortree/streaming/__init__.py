"""Structured Streaming jobs: profile matching of arriving applications and partner-report flag upserts."""

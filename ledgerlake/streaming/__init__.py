"""Structured Streaming jobs: stream landing, error routing, running summaries,
failure alarms and score-file handling. Every job keeps its progress in a
checkpoint folder, so a restart resumes where it stopped."""

"""Table access (scans and sinks) and extraction of fetched payloads."""

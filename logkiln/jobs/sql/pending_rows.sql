SELECT id, raw_text, source, ingested_at FROM pending

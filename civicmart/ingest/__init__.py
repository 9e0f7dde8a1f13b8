"""Ingest snapshots into the raw layer from responses, external loaders, provider records or an archive."""

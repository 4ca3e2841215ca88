"""Writers: raw landing, curated output, catalog table and serving table."""

"""Reading corpus tables, catalogs and lookups, and writing table versions."""

"""Jobs that read the quarterly ZIP archives."""

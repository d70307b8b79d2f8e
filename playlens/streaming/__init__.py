"""Incremental and streaming maintenance of the clean listening totals."""

"""Tenant catalogs and syncing catalog data to the ``base_`` columns of their matches."""

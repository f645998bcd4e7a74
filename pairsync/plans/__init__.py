"""Build competitor lists, sync rules and file layouts from tenant settings."""

"""Reports on match quality, pricing and change history."""

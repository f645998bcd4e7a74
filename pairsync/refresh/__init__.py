"""Refresh the ``comp_`` columns of matches from the global product catalog and the pricing feed."""

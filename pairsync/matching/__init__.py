"""Match candidate generation by barcode, by title similarity and transitively through existing matches."""

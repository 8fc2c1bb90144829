"""streaming of the partsmart warehouse."""

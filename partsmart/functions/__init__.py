"""functions of the partsmart warehouse."""

"""Sales hierarchy history, and attribution of facts to the point-in-time or current hierarchy."""

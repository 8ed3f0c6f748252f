"""The delivery domain: cleaners, dimensions, the order fact, metrics and loads."""

"""Silver and gold models, implemented as DataFrame transformations."""

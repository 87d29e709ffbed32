"""Review analyses, implemented as DataFrame transformations."""

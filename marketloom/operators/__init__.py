"""DataFrame transformations: the research logic and the ordering and reshaping operators it builds on."""

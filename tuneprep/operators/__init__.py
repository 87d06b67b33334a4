"""DataFrame transformations that do no table I/O and can be chained with ``DataFrame.transform``."""

"""DataFrame operators of the catalog load; each composes with ``DataFrame.transform``."""

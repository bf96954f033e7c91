"""DataFrame transformations that turn feed messages into statistics, archives and the report."""

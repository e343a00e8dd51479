"""Declared schemas, table readers, sinks and catalog namespaces."""

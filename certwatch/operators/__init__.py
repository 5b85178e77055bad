"""DataFrame -> DataFrame steps of the audit and of probe-log analytics."""

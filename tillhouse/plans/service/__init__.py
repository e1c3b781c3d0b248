"""SLA and incident reports."""

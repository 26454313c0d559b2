"""Column expressions shared by the operators: time, object keys, payloads, conformance, logs."""

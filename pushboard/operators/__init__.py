"""Frame-to-frame operators: conforming, batching, delivery, retention and the reports."""

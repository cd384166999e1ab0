"""DataFrame -> DataFrame operators: dedupe, conform, flag, join, secure, check."""

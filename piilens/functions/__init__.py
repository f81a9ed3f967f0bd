"""Native column functions: validators and code-point span offsets."""

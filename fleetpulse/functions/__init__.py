"""Native column expressions (no UDFs) for exact rounding, timestamp parsing, scores and labels."""

"""Writers for partitioned layers, JSON documents and keyed state."""

"""Column-level building blocks: time, JSON, classification, text and geometry."""
